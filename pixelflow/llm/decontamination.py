"""Benchmark passages in training texts: windows of words that both hold, and texts without them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.llm.vocabulary import spread
from pixelflow.llm.words import Pieces, TextSlice, mix, text_slices, words
from pixelflow.sources.tables import read_table

WINDOW_WORDS = 10
#: Text of benchmark items that is sent to all tasks at once. A larger benchmark takes more passes.
SENT_BYTES = 1 << 24

#: Everything but digits, letters and characters beyond ASCII ends a word.
BREAKS = np.ones(256, bool)
BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_FACTORS = np.random.default_rng(12).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def window_hashes(found: Pieces, rows: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `length` words of one row."""
    size = np.bincount(found.row, minlength=rows)
    left = np.repeat(np.cumsum(size), size) - np.arange(len(found.row))
    first = np.flatnonzero(left >= length)
    total = np.full(len(first), length, np.uint64)
    for i in range(length):
        total += found.hash[first + i] * _FACTORS[i % 64]
        total = mix(total) if i % 64 == 63 else total
    return first, mix(total)


def spelled_words(part: TextSlice, found: Pieces) -> tuple[bytes, np.ndarray]:
    """The lower-cased words, each closed by a space, and where each one starts."""
    length = found.end - found.start + 1
    starts = np.append(0, np.cumsum(length))
    text = np.full(int(starts[-1]), 0x20, np.uint8)
    body = np.ones(len(text), bool)
    body[starts[1:] - 1] = False
    text[body] = part.data[spread(found.start, length - 1)]
    text[(text >= 0x41) & (text <= 0x5A)] += 32
    return text.tobytes(), starts


@dataclass
class Windows:
    """The distinct windows of benchmark items: sorted hashes, words to compare, and the items that hold each."""

    names: np.ndarray
    lengths: list[int]
    hashes: np.ndarray
    text: bytes  # the words of all items
    start: np.ndarray  # window i is text[start[i] : end[i]]
    end: np.ndarray
    first_item: np.ndarray  # its items are item[first_item[i] : first_item[i + 1]], numbers of names
    item: np.ndarray


def item_windows(names: list[str], texts: pa.Array, window_words: int) -> Windows:
    """All runs of `window_words` words of each item; an item of fewer words is one window."""
    distinct, number = np.unique(np.array(names, object), return_inverse=True)
    entries, written, before = [], [], 0
    for part in text_slices(texts):
        found = words(part, breaks=BREAKS)
        text, starts = spelled_words(part, found)
        size = np.bincount(found.row, minlength=part.rows)
        for length in set(np.minimum(size[size > 0], window_words).tolist()):
            first, hashes = window_hashes(found, part.rows, length)
            own = (size[found.row[first]] == length) | (length == window_words)
            first, hashes = first[own], hashes[own]
            item = number[part.first + found.row[first]]
            entries.append(np.stack([hashes.view(np.int64), item, before + starts[first], before + starts[first + length], 0 * first + length]))
        written.append(text)
        before += len(text)
    hashes, item, start, end, length = np.concatenate(entries, axis=1) if entries else np.empty((5, 0), np.int64)
    hashes = hashes.view(np.uint64)
    order = np.lexsort((item, hashes))
    order = order[(np.diff(hashes[order], prepend=0) != 0) | (np.diff(item[order], prepend=-1) != 0)]
    opens = np.flatnonzero(np.diff(hashes[order], prepend=0) != 0)
    one = order[opens]
    return Windows(
        distinct, np.unique(length).tolist(), hashes[one], b"".join(written), start[one], end[one], np.append(opens, len(order)), item[order]
    )


def find_windows(known: Windows, part: TextSlice, found: Pieces) -> np.ndarray:
    """(first word, words, window) of every benchmark window in the texts, compared word by word."""
    hits = []
    for length in known.lengths:
        first, hashes = window_hashes(found, part.rows, length)
        at = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
        likely = np.flatnonzero(known.hashes[at] == hashes)
        if len(likely):
            hits.append(np.stack([first[likely], np.full(len(likely), length), at[likely]]))
    if not hits:
        return np.empty((3, 0), np.int64)
    first, length, window = np.concatenate(hits, axis=1)
    text, starts = spelled_words(part, found)
    ranges = zip(starts[first].tolist(), starts[first + length].tolist(), known.start[window].tolist(), known.end[window].tolist())
    same = np.fromiter((text[a:b] == known.text[c:d] for a, b, c, d in ranges), bool, len(first))
    return np.stack([first, length, window])[:, same]


FOUND = "n_words long, n_hit long, items array<string>, passages array<struct<first_word:long, words:long, start:long, end:long>>"


def scan_slice(known: Windows, part: TextSlice, items: pa.Array, passages: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
    """The columns of FOUND for a slice, together with what earlier passes found, and the bytes outside passages."""
    found = words(part, breaks=BREAKS)
    size = np.bincount(found.row, minlength=part.rows)
    opens = np.cumsum(size) - size
    first, length, window = find_windows(known, part, found)
    edges = np.zeros(len(found.row) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + length, -1)
    earlier = passages.flatten()
    if len(earlier):
        row = np.repeat(np.arange(part.rows), passages.value_lengths().to_numpy())
        start = opens[row] + earlier.field("first_word").to_numpy()
        np.add.at(edges, start, 1)
        np.add.at(edges, start + earlier.field("words").to_numpy(), -1)
    hit = np.cumsum(edges[:-1]) > 0

    new_row = np.diff(found.row, prepend=-1) != 0
    begin = np.flatnonzero(hit & (new_row | ~np.append(False, hit[:-1])))
    stop = np.flatnonzero(hit & np.append(new_row[1:] | ~hit[1:], True)[: len(hit)]) + 1
    row = found.row[begin]
    spans = [begin - opens[row], stop - begin, found.start[begin] - part.offsets[row], found.end[stop - 1] - part.offsets[row]]
    bounds = pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=part.rows))), pa.int32())
    spans = pa.StructArray.from_arrays([pa.array(s) for s in spans], ["first_word", "words", "start", "end"])

    held = items.to_pylist()
    count = known.first_item[window + 1] - known.first_item[window]
    named = np.unique(np.stack([np.repeat(found.row[first], count), known.item[spread(known.first_item[window], count)]]), axis=1)
    for of_row, item in named.T.tolist():
        held[of_row] = [*held[of_row], known.names[item]]
    held = [sorted(set(names)) if names else names for names in held]

    cuts = np.zeros(len(part.data) + 1, np.int64)
    cuts[found.start[begin]] += 1
    cuts[found.end[stop - 1]] -= 1
    outside = np.cumsum(cuts[:-1]) == 0
    n_hit = np.bincount(found.row[hit], minlength=part.rows)
    columns = [pa.array(size), pa.array(n_hit), pa.array(held, pa.list_(pa.string())), pa.ListArray.from_arrays(bounds, spans)]
    return columns, outside


def scan(docs: DataFrame, benchmark: DataFrame, text_column: str, item_column: str, item_text: str, window_words: int, sent_bytes: int, cut: bool) -> DataFrame:
    """(row, text) of every row and the columns of FOUND; with `cut`, `text` lacks the passages."""
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("name"), F.coalesce(item_text, F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text") + F.octet_length("name"))).first()[0] or 0
    passes = max(1, -(-total // sent_bytes))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(text_column, F.lit("")).alias("text"))
    kinds = [kind.strip().split(" ", 1) for kind in ("n_words long", "n_hit long", "items array<string>", FOUND.split(">, ", 1)[1])]
    empty = {name: F.lit(0).cast(kind) if kind == "long" else F.array().cast(kind) for name, kind in kinds}
    rows = rows.withColumns(empty)
    row_kind = rows.schema["row"].dataType.simpleString()

    def search(windows, last: bool):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch.column(1)):
                    own = batch.slice(part.first, part.rows)
                    columns, outside = scan_slice(windows.value, part, own.column(4), own.column(5))
                    text = own.column(1)
                    if cut and last:
                        ends = np.append(0, np.cumsum(outside))[part.offsets]
                        data = part.data[outside]
                        text = pa.Array.from_buffers(pa.large_string(), part.rows, [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([own.column(0), text, *columns], batch.schema.names)

        return find

    for number in range(passes):
        taken = items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == number).toArrow()
        known = item_windows(taken["name"].to_pylist(), taken["text"].combine_chunks(), window_words)
        rows = rows.mapInArrow(search(context.broadcast(known), number == passes - 1), f"row {row_kind}, text string, {FOUND}")
    return rows


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    sent_bytes: int = SENT_BYTES,
) -> DataFrame:
    """(id, n_words, n_hit, items, passages) of every row: the benchmark's windows in its text.

    Words are lower-cased (A-Z) runs of letters, digits and characters beyond ASCII. A window is
    any `window_words` consecutive words of an item, or all of a shorter item. `n_hit` counts the
    words of the text inside windows, `items` names the items whose windows it holds, and
    `passages` gives each run of such words: its first word, its number of words, and its bytes.

    Null and empty texts have no words; empty items have no windows. Rows with equal or null ids
    count each for itself. Items that share an id are one item; one without an id is named ''.
    At most about `sent_bytes` of the benchmark are sent to all tasks at once.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = scan(texts.select("id", "text"), benchmark, "text", item_column, item_text, window_words, sent_bytes, cut=False)
    return found.select(F.col("row.id").alias(id_column), "n_words", "n_hit", "items", "passages")


def decontaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    most_hit: float = 0.5,
    window_words: int = WINDOW_WORDS,
    sent_bytes: int = SENT_BYTES,
) -> DataFrame:
    """`docs` without benchmark passages, and without the rows that consist of them for more than `most_hit`.

    All columns stay as they are but for the text; rows without passages keep theirs, null ones too.
    """
    found = scan(docs, benchmark, text_column, item_column, item_text, window_words, sent_bytes, cut=True)
    kept = found.filter(F.col("n_hit") <= most_hit * F.col("n_words"))
    text = F.when(F.col("n_hit") > 0, F.col("text")).otherwise(F.col("row")[text_column])
    return kept.select(*[(text if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its benchmark passages: words hit, and the items as a count and a digest."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items: Column = F.size("items").cast("long")
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", items.alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
