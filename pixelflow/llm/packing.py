"""Packing of documents into training sequences of a fixed token capacity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.llm.vocabulary import WORD_VOCABULARY, read_vocabulary, shared_encoder, spread
from pixelflow.llm.words import text_slices, words
from pixelflow.sources.tables import read_table

CAPACITY = 4096
END_ID = 2
#: Documents are packed in groups that close once they hold this many tokens.
GROUP_TOKENS = 1 << 22
#: A sequence with at most this much free room is padded; emptier ones are cut anew.
SLACK = 64

#: A run of one document's tokens: document number, first token, length.
Piece = tuple[int, int, int]


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Item numbers per bin: items in falling size, each into the first bin with room for it.

    A tournament tree over the bins keeps the largest free room of every subtree, so the first
    bin with room is found by walking down from the root.
    """
    leaves = 1
    while leaves < len(sizes):
        leaves *= 2
    room = [capacity] * (2 * leaves)
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def cut_stream(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Cut a stream of pieces into full sequences; the rest into lengths that are powers of two."""
    total = sum(length for _, _, length in pieces)
    lengths = [capacity] * (total // capacity)
    lengths += [1 << bit for bit in reversed(range(capacity.bit_length())) if total % capacity >> bit & 1]
    sequences, waiting = [], list(reversed(pieces))
    for free in lengths:
        sequence = []
        while free:
            doc, start, length = waiting.pop()
            taken = min(free, length)
            sequence.append((doc, start, taken))
            free -= taken
            if taken < length:
                waiting.append((doc, start + taken, length - taken))
        sequences.append(sequence)
    return sequences


def pack_lengths(lengths: list[int], capacity: int = CAPACITY, slack: int = SLACK) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of documents of these lengths once.

    Full-capacity runs of long documents form sequences of their own. The rests are packed by
    first-fit decreasing. The few sequences that stay emptier than `slack` are joined and cut
    into full ones and powers of two, which need no padding.
    """
    sequences: list[list[Piece]] = []
    rests: list[Piece] = []
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        sequences += [[(doc, start, capacity)] for start in range(0, whole, capacity)]
        if length > whole:
            rests.append((doc, whole, length - whole))
    loose: list[Piece] = []
    for members in first_fit_decreasing([r[2] for r in rests], capacity):
        sequence = [rests[i] for i in members]
        if capacity - sum(r[2] for r in sequence) <= slack:
            sequences.append(sequence)
        else:
            loose += sequence
    return sequences + cut_stream(loose, capacity)


PACKED = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    vocabulary: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    seed: int = 17,
) -> DataFrame:
    """Pieces of documents with their place in sequences of at most `capacity` tokens.

    One row per piece: id, start (the document's tokens before it), length, ids (its token ids
    as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset within the
    sequence, without gaps from 0. Every document ends with `end_id`, so null and empty texts
    are one token. Documents are dealt out at random; each task packs one bounded group after
    the other, so no group depends on how the input was sorted or skewed.
    """
    definition = vocabulary.decode()

    def rows(ids: pa.Array, tokens: np.ndarray, lengths: np.ndarray, first_sequence: int) -> tuple[pa.RecordBatch, int]:
        sequences = pack_lengths(lengths.tolist(), capacity)
        table = np.array([(*p, first_sequence + k) for k, s in enumerate(sequences) for p in s], np.int64)
        doc, start, length, sequence = table.T
        doc_start = np.cumsum(lengths) - lengths
        before = np.cumsum(length) - length
        opens = np.flatnonzero(np.diff(sequence, prepend=-1))
        offset = before - np.repeat(before[opens], np.diff(np.append(opens, len(doc))))
        data = tokens[spread(doc_start[doc] + start, length)].astype("<u4")
        ends = np.append(0, np.cumsum(length) * 4).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        columns = [ids.take(pa.array(doc)), start, length, packed, lengths[doc], sequence, offset]
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names), len(sequences)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        next_sequence = TaskContext.get().partitionId() << 33
        ids, tokens, lengths, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal next_sequence, ids, tokens, lengths, held
            batch, used = rows(pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate(lengths), next_sequence)
            next_sequence += used
            ids, tokens, lengths, held = [], [], [], 0
            return batch

        for batch in batches:
            for part in text_slices(batch.column(1)):
                coded, counts = encoder.encode(part, words(part, fold=False))
                closed = np.full(len(coded) + len(counts), end_id, np.int32)
                closed[np.arange(len(coded)) + np.repeat(np.arange(len(counts)), counts)] = coded
                ids.append(batch.column(0).slice(part.first, part.rows))
                tokens.append(closed)
                lengths.append(counts + 1)
                held += len(closed)
                if held >= GROUP_TOKENS:
                    yield close()
        if held:
            yield close()

    kind = docs.schema[id_column].dataType.simpleString()
    dealt = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    dealt = dealt.repartition(F.xxhash64("id", F.lit(seed))).sortWithinPartitions(F.xxhash64("id", F.lit(seed)), "id")
    return dealt.mapInArrow(pack, f"id {kind}, {PACKED}").withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, root, "documents"), read_vocabulary(WORD_VOCABULARY))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
