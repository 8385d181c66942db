"""From raw documents to packed training sequences.

Each stage gets what the one before it kept, as a written table, so a lost executor repeats
part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.llm.exact_dedup import exact_groups
from pixelflow.llm.near_duplicates import similar_documents
from pixelflow.llm.packing import pack_documents
from pixelflow.llm.secrets import find_secrets, mask_secrets
from pixelflow.llm.storage import staged
from pixelflow.llm.toxicity import TOXIC_FROM, score_toxicity
from pixelflow.llm.vocabulary import WORD_VOCABULARY, read_vocabulary
from pixelflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the models, fitted on all labels, don't find toxic."""
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(True), keep=tuple(docs.columns))
    return scored.filter(F.col("score") < TOXIC_FROM).select(docs.columns)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the listed ids; Spark sends a short list to all tasks and joins a long one."""
    return docs.join(staged(dropped.select("doc_id"), "dropped_documents"), "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without(docs, exact_groups(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return without(docs, similar_documents(docs).filter("doc_id <> component_id"))


def mask_all_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret."""
    text = mask_secrets(F.col("text"), F.col("secrets"))
    masked = find_secrets(docs).withColumn("text", text)
    changed = F.when(F.size("secrets") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", changed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of the documents' tokens."""
    return pack_documents(docs, read_vocabulary(WORD_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_all_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
