"""Documents linked by the similarity of their word shingles, exactly, without comparing all pairs.

Two sets whose Jaccard similarity is at least 0.8 share a shingle among the first fifth of each,
in any order of shingles that holds for all sets. The join indexes these first shingles, frequent
ones last, and leaves out what relations between sets already tell:

- Equal sets are one set.
- Every set is first compared with the hub of most of its index lists. Linked sets form a class,
  and a set inherits the links of its class: it looks for partners outside it only.
- Index lists are cut into blocks by how much of a set lies behind the shingle's position. Where
  two similar sets meet, these remainders are similar too, so a set reads the blocks next to its
  own and skips all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.llm.counting import count_keys
from pixelflow.llm.id_filter import may_be_in
from pixelflow.llm.storage import discard, staged
from pixelflow.llm.words import TextSlice, mix, text_slices, words
from pixelflow.operators.components import connected_components
from pixelflow.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
#: Frequent shingles that the common order puts last, at most. Any order gives the same links.
ORDERED_LAST = 1 << 18

_WORD_FACTORS = np.random.default_rng(5).integers(0, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a slice as positive numbers, by row, and the row of each."""
    found = words(part)
    size = np.bincount(found.row, minlength=part.rows)
    left = np.repeat(np.cumsum(size), size) - np.arange(len(found.hash))
    starts = np.flatnonzero((left >= SHINGLE_WORDS) | (left == np.repeat(size, size)))
    total = np.zeros(len(starts), np.uint64)
    for i, factor in enumerate(_WORD_FACTORS):
        inside = left[starts] > i
        total[inside] += found.hash[starts[inside] + i] * factor
    shingle = (mix(total) >> np.uint64(1)).astype(np.int64)
    order = np.lexsort((shingle, found.row[starts]))
    shingle, row = shingle[order], found.row[starts][order]
    new = (np.diff(shingle, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
    return shingle[new], row[new]


def set_ids(shingle: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One positive number for each row's set, whatever the order of its shingles."""
    ends = np.cumsum(size)
    sums = np.zeros(len(shingle) + 1, np.uint64)
    np.cumsum(mix(shingle.astype(np.uint64)), out=sums[1:])
    return (mix(sums[ends] - sums[ends - size] + size.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles that occur in many texts, and the logarithm of their counts."""
    seen = count_keys(texts, lambda part: shingle_sets(part)[0], most_frequent=ORDERED_LAST, least=2)
    top = seen.groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(ORDERED_LAST).toPandas()
    top = top.sort_values("key")
    return top["key"].to_numpy(np.int64), np.log2(top["n"].to_numpy(np.float64)).astype(np.int64)


def index_sets(texts: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(id, set_id, size, own, leading): each text's set and its first shingles in the common order.

    `own` counts those of the first shingles that aren't frequent.
    """
    held = texts.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = held.value
        for batch in batches:
            for part in text_slices(batch.column(1)):
                shingle, row = shingle_sets(part)
                size = np.bincount(row, minlength=part.rows)
                starts = np.cumsum(size) - size
                late = np.zeros(len(shingle), np.int64)
                if len(known) and len(shingle):
                    at = np.minimum(np.searchsorted(known, shingle), len(known) - 1)
                    late = np.where(known[at] == shingle, rank[at], 0)
                order = np.lexsort((shingle, late, row))
                leading = size - -(-PERCENT * size // 100) + (size > 0)
                position = np.arange(len(shingle)) - np.repeat(starts, size)
                taken = order[position < np.repeat(leading, size)]
                own = np.bincount(row[taken], weights=late[taken] == 0, minlength=part.rows).astype(np.int64)
                bounds = pa.array(np.append(0, np.cumsum(leading)), pa.int32())
                columns = [
                    batch.column(0).slice(part.first, part.rows),
                    pa.array(set_ids(shingle, size)),
                    pa.array(size),
                    pa.array(own),
                    pa.ListArray.from_arrays(bounds, pa.array(shingle[taken])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "set_id", "size", "own", "leading"])

    kind = texts.schema["id"].dataType.simpleString()
    return staged(texts.mapInArrow(index, f"id {kind}, set_id long, size long, own long, leading array<long>"), "shingle_index")


POSTING = ("shingle", "set_id", "size", "position", "hub", "hub_size")


def shared_postings(index: DataFrame) -> DataFrame:
    """(shingle, set_id, size, position, hub, hub_size) of all index lists with several sets.

    The hub of a list is its set with the fewest shingles of its own, then the smallest number:
    the original in most lists of its edited copies, which have shingles that it lacks. Lists stream through sorted partitions, so
    their length needs no memory.
    """

    def batch_of(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in rows], list(POSTING))

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.full((len(POSTING), 1), -1)  # held back until the next row tells whether its list goes on
        begun = False  # whether an earlier row of the held-back row's list was written
        for batch in batches:
            rows = np.stack([column.to_numpy() for column in batch.columns])
            rows = np.column_stack([last, np.concatenate([rows, rows[1:3]])])
            rows = rows[:, np.append(True, np.any(np.diff(rows[:2]) != 0, axis=0))]
            goes_on = np.diff(rows[0]) == 0
            opener = np.maximum.accumulate(np.append(0, np.where(goes_on, 0, np.arange(1, rows.shape[1]))))
            rows[4:] = rows[4:, opener]
            follows = np.append(begun, goes_on)
            yield batch_of(rows[:, :-1][:, goes_on | follows[:-1]])
            last, begun = rows[:, -1:], bool(follows[-1])
        if begun:
            yield batch_of(last)

    postings = index.select("set_id", "size", "own", F.posexplode("leading").alias("position", "shingle"))
    ordered = postings.select("shingle", "set_id", "size", F.col("position").cast("long"), "own").repartition("shingle")
    lists = ordered.sortWithinPartitions("shingle", "own", "set_id").drop("own")
    return staged(lists.mapInArrow(share, ", ".join(f"{column} long" for column in POSTING)), "shared_postings")


def leading_count(size: Column) -> Column:
    return size - F.ceil(PERCENT * size / 100) + 1


def least_shared(size_a: Column, size_b: Column) -> Column:
    """How many of their leading shingles two similar sets have in common at least.

    Beyond its leading fifth a set of n holds less than 0.8 n shingles. All others that similar
    sets share lie among the leading ones of both.
    """
    needed = F.ceil(PERCENT * (size_a + size_b) / (100 + PERCENT))
    return F.greatest(needed - F.ceil(PERCENT * F.greatest(size_a, size_b) / 100) + 1, F.lit(1))


def sets_of(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """(set_id, shingles): the whole sets of the texts with the wanted ids, and of few others."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                shingle, row = shingle_sets(part)
                size = np.bincount(row, minlength=part.rows)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(shingle))
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(shingle, size)), lists], ["set_id", "shingles"])

    probable = may_be_in(texts, F.col("id"), wanted, F.col("id")).filter("listed").select("text")
    return staged(probable.mapInArrow(cut, "set_id long, shingles array<long>"), "compared_sets")


def with_common(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with the sizes of both sets in `column` and how much they have in common."""
    compared = pairs
    for side in ("a", "b"):
        own = may_be_in(sets, F.col("set_id"), pairs, F.col(side)).filter("listed")
        own = own.select(F.col("set_id").alias(side), F.col(column).alias(f"of_{side}"))
        compared = compared.join(own, side)
    sizes = {"size_a": F.size("of_a"), "size_b": F.size("of_b"), "common": F.size(F.array_intersect("of_a", "of_b"))}
    return compared.withColumns(sizes).drop("of_a", "of_b")


def paired_sets(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()


def linked_pairs(pairs: DataFrame, texts: DataFrame, index: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of set ids whose similarity is high enough, by their whole sets."""
    ids = index.select("set_id", "id").join(paired_sets(pairs), "set_id").groupBy("set_id").agg(F.min("id").alias("id"))
    sets = sets_of(staged(ids, "compared_ids"), texts)
    union = F.col("size_a") + F.col("size_b") - F.col("common")
    similar = with_common(pairs, sets, "shingles").filter(100 * F.col("common") >= PERCENT * union)
    links = staged(similar.select("a", "b"), "linked_sets")
    discard(sets)
    return links


def likely_pairs(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that share enough of their leading shingles."""
    wanted = staged(paired_sets(pairs), "likely_sets")
    probable = may_be_in(index.select("set_id", "size", "leading"), F.col("set_id"), wanted, F.col("set_id")).filter("listed")
    leading = staged(probable.groupBy("set_id").agg(F.first("leading").alias("leading"), F.first("size").alias("size")), "leading_shingles")
    met = with_common(pairs, leading, "leading").drop("size_a", "size_b")
    for side in ("a", "b"):
        met = met.join(leading.select(F.col("set_id").alias(side), F.col("size").alias(f"size_{side}")), side)
    likely = met.filter(F.col("common") >= least_shared(F.col("size_a"), F.col("size_b")))
    likely = staged(likely.select("a", "b"), "likely_pairs")
    discard(leading)
    return likely


def similar_sizes(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def hub_pairs(postings: DataFrame) -> DataFrame:
    """(a, b): each set with the hub that it shares most index lists with, where these may be similar."""
    shared = postings.filter((F.col("set_id") != F.col("hub")) & similar_sizes("size", "hub_size"))
    shared = shared.groupBy("set_id", "hub", "size", "hub_size").count()
    likely = shared.filter(F.col("count") >= least_shared(F.col("size"), F.col("hub_size")))
    return likely.groupBy("set_id").agg(F.max_by("hub", F.struct("count", "hub")).alias("b")).select(F.col("set_id").alias("a"), "b")


def pairs_between_classes(postings: DataFrame, classes: DataFrame) -> DataFrame:
    """(a, b): sets of different classes that may be similar.

    Of each index list, the sets outside the class of its hub meet the sets of other classes, block
    by block. A list of one class, however long, gives no pairs. Similar sets meet first where as
    much is left of either as they must share, and early enough for the other leading shingles
    that they share. What is left of one is then at most a quarter longer than what is left of
    the other, so blocks that grow by a quarter are read up to one away.
    """
    inside = classes.select(F.col("node").alias("set_id"), F.col("component").alias("class"))
    members = postings.join(inside, "set_id", "left").select(
        "shingle", "set_id", "size", (F.col("size") - F.col("position")).alias("left"), F.coalesce("class", "set_id").alias("class"), "hub"
    )
    members = staged(members, "classed_postings")
    of_hub = F.max(F.when(F.col("set_id") == F.col("hub"), F.col("class")))
    lists = members.groupBy("shingle").agg(of_hub.alias("main"), F.min("class").alias("low"), F.max("class").alias("high"))
    mixed = members.join(staged(lists.filter("low < high").select("shingle", "main"), "mixed_lists"), "shingle")
    block = F.floor(F.log("left") / float(np.log(100 / PERCENT)))
    stock = mixed.withColumn("block", block)
    probes = mixed.filter("class <> main").select(
        "shingle",
        F.explode(F.sequence(block - 1, block + 1)).alias("block"),
        *[F.col(c).alias(f"probe_{c}") for c in ("set_id", "size", "left", "class")],
    )
    size, left, probe_size, probe_left = (F.col(c) for c in ("size", "left", "probe_size", "probe_left"))
    later = least_shared(size, probe_size)
    met = probes.join(stock, ["shingle", "block"]).filter(
        (F.col("class") != F.col("probe_class"))
        & ((F.col("class") == F.col("main")) | (F.col("probe_set_id") < F.col("set_id")))
        & ((100 + PERCENT) * F.least(left, probe_left) >= PERCENT * (size + probe_size))
        & (size - left + later <= leading_count(size))
        & (probe_size - probe_left + later <= leading_count(probe_size))
    )
    pairs = met.select(F.least("set_id", "probe_set_id").alias("a"), F.greatest("set_id", "probe_set_id").alias("b"))
    pairs = staged(pairs.distinct(), "pairs_between_classes")
    discard(members)
    return pairs


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every row.

    A text's set holds its distinct runs of five lower-cased (A-Z only) words; a shorter text is
    one run; null, empty and blank texts have no set and link with nothing. Texts link when their
    sets' Jaccard similarity is at least 0.8. component_id is the smallest id that can be reached
    over links. Rows that share an id and have different texts may link their groups.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    index = index_sets(texts, frequent_shingles(texts.select("text")))
    postings = shared_postings(index)
    links = linked_pairs(staged(hub_pairs(postings), "hub_pairs"), texts, index)
    between = pairs_between_classes(postings, connected_components(links))
    discard(postings)
    links = links.unionByName(linked_pairs(likely_pairs(between, index), texts, index))
    classes = connected_components(links).select(F.col("node").alias("set_id"), "component")
    rows = index.join(classes, "set_id", "left").select("id", "size", F.coalesce("component", "set_id").alias("class"))
    smallest = staged(rows.filter("size > 0").groupBy("class").agg(F.min("id").alias("component_id")), "class_ids")
    return rows.join(smallest, "class", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return similar_documents(read_table(spark, root, "documents"))
