"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes, and how often.

The first tokenizer is a byte-level BPE, the second a sentencepiece model that puts a space before
each text, so both read the text behind a space. Ends that both have cut a text into groups. Two
tokens are linked where their byte ranges overlap.

Two passes read the texts. The first yields the distinct linked pairs and their counts per task; a
minimal perfect hash numbers the pairs, and the tasks' counts become dense vectors that are summed
in a tree. The second aligns the texts again and looks the counts up.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.llm.counting import count_keys
from pixelflow.llm.perfect_hash import PerfectHash
from pixelflow.llm.storage import staged
from pixelflow.llm.vocabulary import BYTE_SPLIT, read_ranks, read_vocabulary, spread
from pixelflow.llm.words import Pieces, TextSlice, spaced_chunks, text_slices
from pixelflow.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

#: Pairs whose counts are sent to all tasks at once, about 17 bytes each. More pairs take more passes.
TABLE_PAIRS = 1 << 22


class Tokens:
    """The bytes and the decimal number of every token id."""

    def __init__(self, spelled: list[bytes]):
        self.size = len(spelled)
        self.lengths = np.fromiter(map(len, spelled), np.int64, self.size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(spelled), np.uint8)


def ranked_tokens(ranks: dict[bytes, int]) -> Tokens:
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        spelled[number] = token
    return Tokens(spelled)


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> Tokens:
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
        raise ValueError("the model has pieces that go on after a space, so texts can't be cut there")
    return Tokens(
        [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]
    )


class Ragged:
    """Lists of numbers, one after the other."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values, self.lengths = values, lengths
        self.starts = np.cumsum(lengths) - lengths

    def take(self, at: np.ndarray) -> np.ndarray:
        return self.values[spread(self.starts[at], self.lengths[at])]

    def __add__(self, other: Ragged) -> Ragged:
        return Ragged(np.append(self.values, other.values), np.append(self.lengths, other.lengths))


@dataclass
class Aligned:
    """What the tokens of some pieces of text give; pieces that a tokenizer can't spell are not `exact`."""

    exact: np.ndarray
    n_first: np.ndarray
    n_second: np.ndarray
    n_groups: np.ndarray
    pairs: Ragged  # first id * second vocabulary size + second id of every link, in text order
    groups: Ragged  # the groups as text, each closed by a semicolon

    def __add__(self, other: Aligned) -> Aligned:
        numbers = ("exact", "n_first", "n_second", "n_groups")
        joined = [np.append(getattr(self, name), getattr(other, name)) for name in numbers]
        return Aligned(*joined, self.pairs + other.pairs, self.groups + other.groups)


class TokenAligner:
    """Aligns two tokenizers, each distinct piece of text once while the memo has room."""

    def __init__(self, ranks_file: bytes, model: bytes, memo_links: int = 1 << 21):
        ranks = read_ranks(ranks_file)
        self.first = tiktoken.Encoding("aligned", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first_tokens, self.second_tokens = ranked_tokens(ranks), piece_tokens(self.second)
        self.n_pairs = self.first_tokens.size * self.second_tokens.size
        digits = [str(i).encode() for i in range(max(self.first_tokens.size, self.second_tokens.size))]
        self.digits = Tokens(digits)
        self.memo_links = memo_links
        self._clear()

    def _clear(self) -> None:
        self.keys, self.slots = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.known = self._align([])

    def pieces(self, part: TextSlice) -> Pieces:
        """Cuts at which both tokenizers end a token, whatever stands around them."""
        return spaced_chunks(part, lone=True)

    def look_up(self, part: TextSlice, pieces: Pieces) -> np.ndarray:
        """The number of each piece in `known`, which holds until the next call."""
        if len(self.known.pairs.values) > self.memo_links:
            self._clear()
        distinct, first, inverse = np.unique(pieces.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            texts = [part.data[s:e].tobytes() for s, e in zip(pieces.start[first[new]], pieces.end[first[new]])]
            slots = len(self.known.exact) + np.arange(len(texts))
            self.known += self._align(texts)
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.slots = np.insert(self.slots, at[new], slots)
            at = np.searchsorted(self.keys, distinct)
        return self.slots[at][inverse]

    def _align(self, raw: list[bytes]) -> Aligned:
        """Align texts that begin with a space."""
        texts = [text.decode("utf-8", "replace") for text in raw]
        coded = (
            [self.first.encode_ordinary(text) for text in texts],
            self.second.encode([text[1:] for text in texts], num_threads=1) if texts else [],
        )
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        exact = np.ones(len(raw), bool)
        ids, text_of = [], []
        for tokens, lists in zip((self.first_tokens, self.second_tokens), coded):
            count = np.fromiter(map(len, lists), np.int64, len(raw))
            ids.append(np.fromiter((i for one in lists for i in one), np.int64, int(count.sum())))
            text_of.append(np.repeat(np.arange(len(raw)), count))
            length = np.bincount(text_of[-1], tokens.lengths[ids[-1]], len(raw)).astype(np.int64)
            same = length == size
            spelled = ids[-1][same[text_of[-1]]]
            spelled = tokens.data[spread(tokens.starts[spelled], tokens.lengths[spelled])]
            wrong = np.repeat(np.arange(len(raw)), size * same)[spelled != data[np.repeat(same, size)]]
            same[wrong] = False
            exact &= same

        ends = []
        for side, tokens in enumerate((self.first_tokens, self.second_tokens)):
            kept = exact[text_of[side]]
            ids[side], text_of[side] = ids[side][kept], text_of[side][kept]
            ends.append(np.cumsum(tokens.lengths[ids[side]]))
        links = np.sort(np.concatenate(ends), kind="stable")
        shared = links[1:][np.diff(links) == 0]
        links = links[np.diff(links, prepend=0) != 0]
        at = [np.searchsorted(end, links) for end in ends]
        link_text = text_of[0][at[0]]

        both = np.concatenate(ids)
        group = np.concatenate([np.searchsorted(shared, end) for end in ends])
        side = np.repeat([0, 1], [len(i) for i in ids])
        order = np.argsort(2 * group + side, kind="stable")
        group, side, both = group[order], side[order], both[order]
        closes = np.diff(group, append=-1) != 0
        mark = np.where(closes, ord(";"), np.where(np.diff(side, append=0) != 0, ord("|"), ord(",")))
        length = self.digits.lengths[both] + 1
        written = np.empty(int(length.sum()), np.uint8)
        last = np.cumsum(length) - 1
        body = np.ones(len(written), bool)
        body[last] = False
        written[last] = mark
        written[body] = self.digits.data[spread(self.digits.starts[both], length - 1)]

        def per_text(of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(of, weights, len(raw)).astype(np.int64)

        in_text = np.concatenate(text_of)[order]
        return Aligned(
            exact,
            per_text(text_of[0]),
            per_text(text_of[1]),
            per_text(in_text[closes]),
            Ragged(ids[0][at[0]] * self.second_tokens.size + ids[1][at[1]], per_text(link_text)),
            Ragged(written, per_text(in_text, length)),
        )


@functools.lru_cache(maxsize=1)
def shared_aligner(ranks_file: bytes, model: bytes) -> TokenAligner:
    """One aligner for all tasks that a Python worker runs in turn."""
    return TokenAligner(ranks_file, model)


def behind_space(column: pa.Array) -> pa.Array:
    """The texts as both tokenizers read them; null ones are empty."""
    none = pa.scalar("", pa.large_string())
    return pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), pc.fill_null(column.cast(pa.large_string()), none), none)


def exact_pieces(aligner: TokenAligner, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row and memo number of every piece of the texts that both tokenizers spell as they are."""
    pieces = aligner.pieces(part)
    slots = aligner.look_up(part, pieces)
    spelled = np.diff(part.offsets) > 1
    spelled[pieces.row[~aligner.known.exact[slots]]] = False
    taken = spelled[pieces.row]
    return pieces.row[taken], slots[taken]


def linked_pairs(texts: DataFrame, ranks_file: bytes, model: bytes) -> DataFrame:
    """(key, n): in how many texts two tokens are linked, in parts that are yet to be summed."""

    def pairs_of(part: TextSlice) -> np.ndarray:
        aligner = shared_aligner(ranks_file, model)
        row, slots = exact_pieces(aligner, part)
        held = np.unique(row * len(aligner.known.exact) + slots)
        row, slots = np.divmod(held, len(aligner.known.exact)) if len(held) else (held, held)
        pairs = aligner.known.pairs
        found = np.unique(np.repeat(row, pairs.lengths[slots]) * aligner.n_pairs + pairs.take(slots))
        return found % aligner.n_pairs

    return staged(count_keys(texts, pairs_of, prepare=behind_space), "linked_pairs")


class PairCounts:
    """Counts of pairs by the number that a perfect hash gives each; its key is kept to verify it."""

    def __init__(self, keys: np.ndarray, second_size: int):
        self.hash, self.second_size = PerfectHash(keys), second_size
        self.keys = np.empty_like(keys)
        self.keys[self.hash.numbers(keys)] = keys
        self.counts = np.zeros(len(keys), np.int64)
        self.best = np.zeros(len(keys), bool)

    def numbers(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are in the table, and the numbers of those."""
        number = self.hash.numbers(keys)
        here = np.zeros(len(keys), bool)
        here[number >= 0] = self.keys[number[number >= 0]] == keys[number >= 0]
        return here, number[here]

    def fill(self, counts: np.ndarray) -> None:
        """Take the counts, and mark those that no other pair of the same first token exceeds."""
        self.counts = counts
        order = np.argsort(self.keys)
        opens = np.flatnonzero(np.diff(self.keys[order] // self.second_size, prepend=-1))
        highest = np.maximum.reduceat(counts[order], opens) if len(opens) else counts
        self.best[order] = counts[order] == np.repeat(highest, np.diff(np.append(opens, len(order))))


def sum_counts(pairs: DataFrame, table: PairCounts) -> PairCounts:
    """The table with the counts of all tasks, added up as dense vectors in a tree."""
    context = pairs.sparkSession.sparkContext
    held = context.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(held.value.keys), np.int64)
        for batch in batches:
            here, number = held.value.numbers(batch.column(0).to_numpy())
            np.add.at(counts, number, batch.column(1).to_numpy()[here])
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], ["counts"])

    vectors = pairs.select("key", "n").mapInArrow(count, "counts binary").rdd
    table.fill(vectors.map(lambda row: np.frombuffer(row.counts, np.int64)).treeReduce(np.add))
    held.unpersist()
    return table


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_tokens(
    docs: DataFrame,
    ranks_file: bytes,
    model: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    table_pairs: int = TABLE_PAIRS,
) -> DataFrame:
    """How the tokens of a byte-level vocabulary (a) and a sentencepiece model (b) align in every row.

    Returns the id, the number of tokens, groups and links, and `groups`: the ids of each group as
    `a1,a2|b1`, joined by semicolons. A pair's count is the number of rows in which it is linked.
    `count_sum` adds the counts of a row's links; `n_best` is how many of them have the highest
    count of any pair with their first token. Special strings in texts are plain text. Null and
    empty texts, and those that the tokens of either side don't spell byte by byte, have no tokens:
    zeros and no groups. Rows with equal or null ids count each for itself. Work and memory don't
    depend on the length of a text but for the text and its groups themselves.

    The counts of at most `table_pairs` pairs are sent to all tasks; more pairs are taken in
    several passes over the texts, all pairs of a first token in the same one.
    """
    second_size = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pairs = linked_pairs(texts.select("text"), ranks_file, model)
    distinct = staged(pairs.select("key").distinct(), "distinct_pairs")
    passes = max(1, -(-distinct.count() // table_pairs))
    turn = F.pmod(F.xxhash64(F.floor(F.col("key") / second_size)), F.lit(passes))
    context = docs.sparkSession.sparkContext

    def look_up(table, last: bool):
        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = shared_aligner(ranks_file, model)
            for batch in batches:
                for part in text_slices(behind_space(batch.column(1))):
                    yield aligned_rows(aligner, table.value, part, batch.slice(part.first, part.rows), last)

        return align

    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number in range(passes):
        keys = distinct.filter(turn == number).toPandas()["key"].to_numpy(np.int64)
        table = context.broadcast(sum_counts(pairs.filter(turn == number), PairCounts(keys, second_size)))
        last = number == passes - 1
        rows = rows.mapInArrow(look_up(table, last), f"id {kind}, {ALIGNED if last else 'text string, n_best long, count_sum long'}")
    return rows.withColumnRenamed("id", id_column)


def aligned_rows(aligner: TokenAligner, table: PairCounts, part: TextSlice, batch: pa.RecordBatch, last: bool) -> pa.RecordBatch:
    """The rows (id, text, n_best, count_sum) of a slice with what the table adds; at last with all results."""
    row, slots = exact_pieces(aligner, part)
    known = aligner.known
    distinct, inverse = np.unique(slots, return_inverse=True)
    here, number = table.numbers(known.pairs.take(distinct))
    piece = np.repeat(np.arange(len(distinct)), known.pairs.lengths[distinct])[here]

    def per_row(of_piece: np.ndarray) -> np.ndarray:
        total = np.zeros(part.rows, np.int64)
        np.add.at(total, row, of_piece)
        return total

    def from_table(values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, piece, values[number])
        return per_row(total[inverse])

    best = batch.column(2).to_numpy() + from_table(table.best)
    count_sum = batch.column(3).to_numpy() + from_table(table.counts)
    if not last:
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(best), pa.array(count_sum)], ["id", "text", "n_best", "count_sum"])
    counts = [per_row(n[slots]) for n in (known.n_first, known.n_second, known.n_groups, known.pairs.lengths)]
    written = per_row(known.groups.lengths[slots])
    ends = np.cumsum(written)
    kept = np.ones(int(written.sum()), bool)
    kept[ends[written > 0] - 1] = False  # the last semicolon of each row
    data = known.groups.take(slots)[kept]
    offsets = np.append(0, np.cumsum(written - (written > 0)))
    groups = pa.Array.from_buffers(pa.large_string(), part.rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    columns = [batch.column(0), *(pa.array(c) for c in (*counts, best, count_sum)), groups.cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document's alignment of a byte-level and a sentencepiece vocabulary, its groups as a digest."""
    ranks_file, model = read_vocabulary(BYTE_VOCABULARY), read_vocabulary(PIECE_MODEL)
    aligned = align_tokens(read_table(spark, root, "documents"), ranks_file, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("*", digest.alias("groups_sha256")).drop("groups")
