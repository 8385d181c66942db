import struct
from collections import defaultdict

import tiktoken
from tokenizers import Tokenizer

from pixelflow.llm.byte_tokens import decode_ids, encode_texts
from pixelflow.llm.packing import first_fit_decreasing, pack_documents
from pixelflow.llm.token_counts import count_tokens
from pixelflow.llm.vocabulary import BYTE_RANKS, BYTE_SPLIT, WORD_VOCABULARY, read_ranks, read_vocabulary


def test_counts_equal_the_library(documents, texts, no_documents):
    vocabulary = read_vocabulary(WORD_VOCABULARY)
    library = Tokenizer.from_str(vocabulary.decode())
    want = {(d, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for d, t in texts.items()}
    assert {tuple(row) for row in count_tokens(documents, vocabulary).collect()} == want
    assert count_tokens(no_documents, vocabulary).count() == 0


def test_long_words_of_a_doubling_pattern_keep_their_own_ids(spark):
    # made-up words abba..., baab...: many rolling hashes can't tell two of equal length apart
    first, second, texts = "a", "b", []
    while len(first) < 1 << 16:
        first, second = first + second, second + first
        texts += [f"{first} {second}"] if len(first) >= 1024 else []
    vocabulary = read_vocabulary(WORD_VOCABULARY)
    library = Tokenizer.from_str(vocabulary.decode())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for row in pack_documents(docs, vocabulary, capacity=1 << 20).collect():
        want = library.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        assert list(struct.unpack(f"<{row.length}I", row.ids)) == want[row.start : row.start + row.length]


def test_byte_tokens_equal_the_rank_library_and_come_back(documents, texts, no_documents):
    ranks = read_vocabulary(BYTE_RANKS)
    library = tiktoken.Encoding("own", pat_str=BYTE_SPLIT, mergeable_ranks=read_ranks(ranks), special_tokens={})
    coded = decode_ids(encode_texts(documents, ranks, char_offsets=True), ranks)
    rows = {row.doc_id: row for row in coded.collect()}
    assert rows.keys() == texts.keys()
    for doc, text in texts.items():
        assert rows[doc].ids == library.encode_ordinary(text)
        assert bytes(rows[doc].decoded).decode() == text
        assert rows[doc].char_starts == library.decode_with_offsets(rows[doc].ids)[1]
    assert encode_texts(no_documents, ranks).count() == 0


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    sizes = [5, 7, 5, 2, 4, 2, 5, 1, 6]
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        place = next((b for b in bins if sum(sizes[i] for i in b) + sizes[item] <= 10), None)
        bins.append([item]) if place is None else place.append(item)
    assert first_fit_decreasing(sizes, 10) == bins


def test_packed_pieces_hold_every_token_once_with_little_padding(documents, texts, no_documents):
    vocabulary = read_vocabulary(WORD_VOCABULARY)
    library = Tokenizer.from_str(vocabulary.decode())
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for row in pack_documents(documents, vocabulary, capacity=256).collect():
        pieces[row.doc_id][row.start] = list(struct.unpack(f"<{row.length}I", row.ids))
        sequences[row.sequence_id][row.offset] = row.length
    for doc, text in texts.items():
        joined = [i for start in sorted(pieces[doc]) for i in pieces[doc][start]]
        assert joined == library.encode(text, add_special_tokens=False).ids + [2]
    padding = 0
    for parts in sequences.values():
        filled = 0
        for offset in sorted(parts):
            assert offset == filled
            filled += parts[offset]
        assert filled <= 256
        padding += 0 if filled & (filled - 1) == 0 else 256 - filled
    assert padding < 0.25 * 256 * len(sequences)
    assert pack_documents(no_documents, vocabulary).count() == 0
