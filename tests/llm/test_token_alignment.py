import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pixelflow.llm.perfect_hash import PerfectHash
from pixelflow.llm.token_alignment import BYTE_VOCABULARY, PIECE_MODEL, align_tokens
from pixelflow.llm.vocabulary import byte_characters, read_vocabulary


@pytest.fixture(scope="module")
def odd_documents(spark, texts):
    """The shared texts, and made-up ones whose spaces, marks and controls the tokenizers treat apart."""
    odd = ["a  b", "  lead", "trail  ", " ", "a ▁ b", "▁", "</s> <s> <0x0A>", "tab \t x", "é  è é", "\x00a", "a　b  c", "x" * 900]
    rows = [*texts.items(), *((1000 + i, text) for i, text in enumerate(odd)), (1000, "a  b"), (None, "a  b"), (None, None)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def aligned_by_bytes(rows):
    """Each text's alignment from the byte ranges of its whole tokenization."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
    byte_of = {c: b for b, c in enumerate(byte_characters())}

    def piece_bytes(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    found = []
    for _, text in rows:
        whole = f" {text}".encode()
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, piece_bytes(i)) for i in second.encode(text)] if text else []
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a, b = [], []
        owners = [[n for n, (_, token) in enumerate(tokens) for _ in token] for tokens in (a, b)]
        overlaps = list(dict.fromkeys(zip(*owners)))
        links = [(a[i][0], b[j][0]) for i, j in overlaps]
        groups, group, last = [], ([], []), (-1, -1)
        for at, (i, j) in enumerate(zip(*owners)):
            for side, number, tokens, before in zip(group, (i, j), (a, b), last):
                side += [str(tokens[number][0])] if number != before else []
            last = (i, j)
            if at + 1 == len(whole) or (owners[0][at + 1] != i and owners[1][at + 1] != j):
                groups.append("|".join(map(",".join, group)))
                group = ([], [])
        found.append((len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return Counter(
        (id, n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for (id, _), (n_a, n_b, groups, links) in zip(rows, found)
    )


@pytest.mark.parametrize("table_pairs", [1 << 22, 1000])
def test_alignment_equals_the_overlaps_of_whole_tokenizations(odd_documents, table_pairs):
    rows, docs = odd_documents
    aligned = align_tokens(docs, read_vocabulary(BYTE_VOCABULARY), read_vocabulary(PIECE_MODEL), table_pairs=table_pairs)
    assert Counter(map(tuple, aligned.collect())) == aligned_by_bytes(rows)


def test_alignment_of_no_documents_is_empty(no_documents):
    assert align_tokens(no_documents, read_vocabulary(BYTE_VOCABULARY), read_vocabulary(PIECE_MODEL)).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.array([int.from_bytes(hashlib.md5(str(i).encode()).digest()[:7], "big") for i in range(50_000)])
    assert np.array_equal(np.sort(PerfectHash(keys).numbers(keys)), np.arange(len(keys)))
    assert (PerfectHash(keys[:0]).numbers(keys[:9]) == -1).all()
