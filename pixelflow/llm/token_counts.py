"""Token counts of documents without their token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.llm.vocabulary import WORD_VOCABULARY, read_vocabulary, shared_encoder
from pixelflow.llm.words import text_slices, words
from pixelflow.sources.tables import read_table

LIMIT = 2048


def count_tokens(docs: DataFrame, vocabulary: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row, for a vocabulary that drops white space.

    White space always ends a pre-token of such a vocabulary. Each task counts the tokens of a
    distinct word once, joins these counts to the words of its documents and sums per document.
    The join stays inside the task, so no word is shuffled. Null and empty texts have 0 bytes
    and 0 tokens; rows with equal ids are counted each for itself.
    """
    definition = vocabulary.decode()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for batch in batches:
            sizes, totals = [], []
            for part in text_slices(batch.column(1)):
                found = words(part, fold=False)
                slots = encoder.look_up(part, found)
                per_row = np.bincount(found.row, weights=encoder.lengths[slots], minlength=part.rows)
                totals.append(per_row.astype(np.int64))
                sizes.append(np.diff(part.offsets))
            if totals:
                columns = [batch.column(0), np.concatenate(sizes), np.concatenate(totals)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    counted = count_tokens(read_table(spark, root, "documents"), read_vocabulary(WORD_VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
