"""Byte-level token ids of texts, and texts of ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from pixelflow.llm.vocabulary import BYTE_RANKS, read_vocabulary, shared_encoder, spread, token_bytes, tokenizer_from_ranks
from pixelflow.llm.words import spaced_chunks, text_slices
from pixelflow.sources.tables import read_table

#: Token ids decoded at once.
DECODED_IDS = 1 << 19


def encode_texts(
    docs: DataFrame, ranks_file: bytes, id_column: str = "doc_id", text_column: str = "text", char_offsets: bool = False
) -> DataFrame:
    """(id, ids) of every row; with `char_offsets` also each token's first character.

    Null and empty texts have no ids. A token that starts inside a character is placed at that
    character.
    """
    definition = tokenizer_from_ranks(ranks_file)
    _, token_ends = token_bytes(ranks_file)
    sizes = np.diff(token_ends)

    def first_characters(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        characters = np.cumsum((data & 0xC0) != 0x80) - 1
        at = np.cumsum(sizes[ids]) - sizes[ids]
        row_start = np.repeat(offsets[:-1], counts)
        return (characters[at] - characters[row_start]).astype(np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                ids, counts = encoder.encode(part, spaced_chunks(part))
                ends = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
                columns = [batch.column(0).slice(part.first, part.rows), pa.ListArray.from_arrays(ends, pa.array(ids))]
                if char_offsets:
                    places = first_characters(part.data, part.offsets, ids, counts)
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(places)))
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "char_starts"][: len(columns)])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {kind}, ids array<int>" + ", char_starts array<int>" * char_offsets
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def decode_ids(coded: DataFrame, ranks_file: bytes, ids_column: str = "ids") -> DataFrame:
    """`coded` with a binary column `decoded`: the bytes of its ids, null for null.

    The bytes of all tokens are joined before anyone reads them as characters, so characters
    that several tokens share come back whole.
    """
    table, token_ends = token_bytes(ranks_file)
    sizes = np.diff(token_ends)
    place = coded.columns.index(ids_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(place)
            counts = np.diff(lists.offsets.to_numpy())
            ends = np.cumsum(counts)
            first = 0
            while first < len(batch):
                before = ends[first] - counts[first]
                last = max(first + 1, int(np.searchsorted(ends, before + DECODED_IDS, "right")))
                rows = lists.slice(first, last - first)
                ids = rows.flatten().to_numpy()
                row = np.repeat(np.arange(len(rows)), np.diff(rows.offsets.to_numpy()))
                per_row = np.bincount(row, weights=sizes[ids], minlength=len(rows)).astype(np.int64)
                data = table[spread(token_ends[:-1][ids], sizes[ids])]
                bounds = pa.py_buffer(np.append(0, np.cumsum(per_row)).astype(np.int32))
                decoded = pa.Array.from_buffers(pa.binary(), len(rows), [None, bounds, pa.py_buffer(data)])
                if rows.null_count:
                    decoded = pa.compute.if_else(rows.is_null(), pa.scalar(None, pa.binary()), decoded)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, last - first).columns, decoded], [*batch.schema.names, "decoded"]
                )
                first = last

    return coded.mapInArrow(decode, StructType([*coded.schema, StructField("decoded", BinaryType())]))


def byte_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    ranks_file = read_vocabulary(BYTE_RANKS)
    coded = decode_ids(encode_texts(read_table(spark, root, "documents"), ranks_file), ranks_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
