"""Groups of documents whose texts are equal apart from white space."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.llm.id_filter import may_be_in
from pixelflow.llm.storage import staged
from pixelflow.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def split_widths() -> Iterator[int]:
    """Bytes that each level splits by: few while all documents take part, then ever more."""
    return chain((64, 1024, 16_384), repeat(262_144))


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every row, by most-significant-byte partitioning.

    Each level splits every open bucket by the next bytes of its texts. A bucket of one document
    is finished, and so is one whose texts end there: their texts are equal byte by byte. The
    others go on to the next level with the rest of their texts. Buckets are counted before
    documents meet them, so copies are combined where they are read and a bucket of any size is
    joined by many tasks. Only documents whose bucket is probably shared move their texts.

    Of a group, the row with the most characters stays, then the smallest id. Null and empty
    texts are equal to white space alone. Rows that share an id stay or go together.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    body = F.regexp_replace(text, WHITE_SPACE, "").cast("binary")
    rows = docs.select(F.col(id_column).alias("id"), F.char_length(text).alias("chars"), body.alias("body"))
    rows = rows.withColumns({"text_sha256": F.sha2("body", 256), "bucket": F.lit(0).cast(docs.schema[id_column].dataType)})
    finished = []
    for width in split_widths():
        key = ["bucket", "ended", "piece"]
        rows = rows.withColumns({"ended": F.length("body") <= width, "piece": F.substring("body", 1, width)})
        shared = rows.groupBy(key).agg(
            F.count(F.lit(1)).alias("members"),
            F.min(F.struct((-F.col("chars")).alias("order"), F.col("id").alias("keep_id"))).alias("best"),
            F.min("id").alias("next_bucket"),
        )
        shared = staged(shared.filter("members > 1"), "exact_buckets")
        goes_on = F.col("members").isNotNull() & ~F.col("ended")
        rows = may_be_in(rows, F.struct(key), shared, F.struct(key))
        alone = rows.filter("NOT listed").select(
            "id",
            "chars",
            "text_sha256",
            F.col("id").alias("keep_id"),
            F.lit(1).cast("long").alias("group_size"),
            "bucket",
            F.lit(None).cast("binary").alias("body"),
        )
        level = rows.filter("listed").join(shared, key, "left").select(
            "id",
            "chars",
            "text_sha256",
            F.coalesce("best.keep_id", "id").alias("keep_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
            F.col("next_bucket").alias("bucket"),
            F.when(goes_on, F.expr(f"substring(body, {width + 1})")).alias("body"),
        )
        level = staged(level.unionByName(alone), "exact_levels")
        finished.append(level.filter("body IS NULL").select("id", "keep_id", "group_size", "text_sha256"))
        rows = level.filter("body IS NOT NULL").select("id", "chars", "text_sha256", "bucket", "body")
        if rows.isEmpty():
            break
    groups = finished[0]
    for more in finished[1:]:
        groups = groups.unionByName(more)
    kept = F.col("id") == F.col("keep_id")
    groups = groups.select(F.col("id").alias(id_column), "keep_id", "group_size", kept.alias("kept"), "text_sha256")
    return groups


def exact_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays in its place and the size of its group."""
    return exact_groups(read_table(spark, root, "documents"))
