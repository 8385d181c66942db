"""Toxicity of documents by two Kneser-Ney models, one of toxic texts and one of ordinary ones.

A model spells a word in steps: its first three bytes, then one or two more at a time, then its
end. Each step is a Kneser-Ney estimate in the context of the spelling so far. What one class
has rarely or never seen backs off to the counts of both classes together, so a rare or new
form of an insult still carries the evidence of its stem, and a word new to both tells nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.llm.storage import staged
from pixelflow.llm.words import TextSlice, hash_ranges, mix, text_slices, words
from pixelflow.sources.tables import read_table

#: Labelled texts that the models are fitted on, at most; drawn by a hash of their ids.
FITTED_TEXTS = 20_000
STEP_BYTES = (3, 4, 5, 6, 8)
DISCOUNT = 0.75
#: A spelling seen less often in all fitted texts counts as new.
LEAST_SEEN = 3
TOXIC_FROM = 0.3


def spellings(part: TextSlice, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each word (row) the node that each step reaches; 0 where the word is already spelled."""
    nodes = [hash_ranges(part, start, np.minimum(start + n, end), fold=True) for n in STEP_BYTES]
    for i in range(len(nodes) - 1, 0, -1):
        nodes[i] = np.where(end - start > STEP_BYTES[i - 1], nodes[i], np.uint64(0))
    nodes.append(mix(hash_ranges(part, start, end, fold=True) + np.uint64(1)))
    return np.stack(nodes, axis=1)


def count_spellings(labelled: DataFrame) -> DataFrame:
    """(parent, node, ordinary, toxic): in how many texts of each class each step occurs.

    Counting texts, not words, keeps one text that repeats itself from looking like many.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(0)):
                found = words(part)
                key = mix(found.hash) + found.row.astype(np.uint64)
                once = np.unique(key, return_index=True)[1]
                nodes, row = spellings(part, found.start[once], found.end[once]), found.row[once]
                parents = np.zeros_like(nodes)
                for i in range(1, nodes.shape[1]):
                    parents[:, i] = np.where(nodes[:, i - 1] != 0, nodes[:, i - 1], parents[:, i - 1])
                node, parent, row = nodes.ravel(), parents.ravel(), np.repeat(row, nodes.shape[1])
                once = np.unique(mix(node) + row.astype(np.uint64), return_index=True)[1]
                once = once[node[once] != 0]
                is_toxic = toxic[part.first + row[once]]
                parent = parent[once]
                node, first, at = np.unique(node[once], return_index=True, return_inverse=True)
                by_class = [np.bincount(at, weights=is_toxic == c, minlength=len(node)).astype(np.int64) for c in (0, 1)]
                columns = [parent[first].view(np.int64), node.view(np.int64), *by_class]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["parent", "node", "ordinary", "toxic"])

    parts = labelled.select("text", "toxic").mapInArrow(count, "parent long, node long, ordinary long, toxic long")
    return parts.groupBy("parent", "node").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def step_ratios(counts: DataFrame) -> DataFrame:
    """(node, ratio): log of a step's probability in toxic texts over that in ordinary ones."""
    classes = ("ordinary", "toxic")
    from_parent = counts.groupBy("parent").agg(
        *[F.sum(c).alias(f"{c}_all") for c in classes],
        *[F.sum((F.col(c) > 0).cast("long")).alias(f"{c}_kinds") for c in classes],
    )
    shared = (F.col("ordinary") + F.col("toxic")) / (F.col("ordinary_all") + F.col("toxic_all"))

    def probability(c: str) -> Column:
        backed_off = DISCOUNT * F.col(f"{c}_kinds") * shared
        estimate = (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + backed_off) / F.col(f"{c}_all")
        return F.when(F.col(f"{c}_all") > 0, estimate).otherwise(shared)

    seen = counts.filter(F.col("ordinary") + F.col("toxic") >= LEAST_SEEN)
    return seen.join(from_parent, "parent").select("node", F.log(probability("toxic") / probability("ordinary")).alias("ratio"))


def compare_likelihoods(texts: DataFrame, ratios: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(id, mean_ratio, top_ratio) of each text: log-likelihood ratio per word, and of its most toxic word."""
    held = texts.sparkSession.sparkContext.broadcast(ratios)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ratio = held.value
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = words(part)
                mean, top = np.zeros(part.rows), np.zeros(part.rows)
                if len(found.hash) and len(node):
                    _, first, at = np.unique(found.hash, return_index=True, return_inverse=True)
                    steps = spellings(part, found.start[first], found.end[first])
                    place = np.minimum(np.searchsorted(node, steps), len(node) - 1)
                    per_word = np.where(node[place] == steps, ratio[place], 0.0).sum(axis=1)[at]
                    totals = np.bincount(found.row, weights=per_word, minlength=part.rows)
                    mean = totals / np.maximum(np.bincount(found.row, minlength=part.rows), 1)
                    np.maximum.at(top, found.row, per_word)
                columns = [batch.column(0).slice(part.first, part.rows), pa.array(mean), pa.array(top)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "mean_ratio", "top_ratio"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(compare, f"id {kind}, mean_ratio double, top_ratio double")


def fit_ratios(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = step_ratios(count_spellings(labelled)).filter(F.abs("ratio") > 0.01).toPandas()
    node = rows["node"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(node)
    return node[order], rows["ratio"].to_numpy()[order]


def calibrate(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a slight pull to zero, by Newton's method."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    pull = np.diag([0.1] * features.shape[1] + [1e-6])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + pull
        step = np.linalg.solve(curve, inputs.T @ (toxic - chance) - pull @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """The columns `keep` of every row and `score`: how likely its text is marked as toxic, from 0 to 1.

    `labels` holds the id and `toxic`, 0 or 1; rows without a label are left out. The models
    learn from the labelled rows for which `training`, a condition on the id column, holds: all,
    or FITTED_TEXTS drawn by a hash. A text's log-likelihood ratio per word and that of its most
    telling word make the score. Null and empty texts have ratio 0. Without labels of both
    classes every score is 0.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    chosen = labels.filter(training).filter(F.col("toxic").isin(0, 1)).groupBy(F.col(id_column).alias("id"))
    chosen = chosen.agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(FITTED_TEXTS)
    labelled = staged(texts.join(chosen, "id"), "labelled_texts")
    ratios = fit_ratios(labelled)
    example = labelled.select(F.struct("id", "toxic").alias("id"), "text")
    known = compare_likelihoods(example, ratios).select("id.toxic", "mean_ratio", "top_ratio").toPandas()
    compared = compare_likelihoods(docs.select(F.struct(*keep).alias("id"), F.col(text_column).alias("text")), ratios)
    if known["toxic"].nunique() < 2:
        return compared.select("id.*", F.lit(0.0).alias("score"))
    mean, top, offset = calibrate(known[["mean_ratio", "top_ratio"]].to_numpy(), known["toxic"].to_numpy()).tolist()
    score = 1 / (1 + F.exp(-(F.col("mean_ratio") * mean + F.col("top_ratio") * top + offset)))
    return compared.select("id.*", score.alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
