"""Exact nearest vectors by inner product."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pixelflow.llm.storage import staged
from pixelflow.sources.tables import read_table

#: A task searches one shard of about so many vectors for one block of about so many queries.
SHARD_ROWS = 16_384
QUERY_ROWS = 4096
LEAF_ROWS = 256


@dataclass
class Ball:
    """A node of the tree: vectors within `radius` of `centre`; leaves list their rows."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray | None = None
    halves: tuple[Ball, ...] = ()


def build_ball_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Halve the vectors along the line between two far ones until leaves are small."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows].astype(np.float64)
    centre = own.mean(axis=0)
    distances = np.linalg.norm(own - centre, axis=1)
    radius = float(distances.max())
    if len(rows) <= LEAF_ROWS or radius == 0:
        return Ball(centre, radius, rows)
    one = own[distances.argmax()]
    other = own[np.linalg.norm(own - one, axis=1).argmax()]
    order = np.argsort(own @ (other - one), kind="stable")
    middle = len(rows) // 2
    return Ball(centre, radius, halves=tuple(build_ball_tree(vectors, rows[h]) for h in (order[:middle], order[middle:])))


def search(tree: Ball, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, least: int | None) -> list[tuple[int, int]]:
    """The k best (score, -id), balls with the highest possible score first.

    No vector of a ball scores more than query * centre + |query| * radius. The search ends when
    the best ball left can't reach the current kth score, or `least`, a kth score found elsewhere.
    """
    direction = query.astype(np.float64)
    norm = float(np.linalg.norm(direction))

    def bound(ball: Ball) -> float:
        reach = float(direction @ ball.centre) + norm * ball.radius
        return reach + 1e-9 * (abs(reach) + norm * ball.radius) + 1e-3

    best: list[tuple[int, int]] = []
    queue = [(-bound(tree), 0, tree)]
    pushed = 1
    while queue:
        top, _, ball = heapq.heappop(queue)
        floor = best[-1][0] if len(best) == k else None
        needed = max((f for f in (floor, least) if f is not None), default=None)
        if needed is not None and -top < needed:
            break
        if ball.rows is None:
            for half in ball.halves:
                heapq.heappush(queue, (-bound(half), pushed, half))
                pushed += 1
            continue
        scores = vectors[ball.rows] @ query
        fit = ids[ball.rows] != own
        if needed is not None:
            fit &= scores >= needed
        found = zip(scores[fit].tolist(), (-ids[ball.rows][fit]).tolist())
        best = heapq.nlargest(k, [*best, *found])
    return best


def quantised(vector: Column, scale: int = 256) -> Column:
    """Whole numbers floor(scale * x); null for a vector that is null or holds null, NaN or infinity."""
    as_double = vector.cast("array<double>")
    usable = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(as_double, lambda x: F.floor(x * scale)))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): for each query the k vectors with the highest inner product.

    Both inputs hold id (whole number) and vector (array of whole numbers); null vectors take no
    part. A query doesn't find its own id, and only finds vectors of its own length. Ties go to
    the smaller id. Every query first searches the shard that its id falls into; the kth score
    found there is the floor for its search in all other shards, which skip most of their balls.
    """
    vectors = vectors.filter("vector IS NOT NULL")
    queries = queries.filter("vector IS NOT NULL")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    key = ["width", "shard", "block"]

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"width": F.size("vector"), "shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")})

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    asked = dealt(queries).select(
        F.col("width").alias("query_width"),
        F.col("shard").alias("home"),
        block.alias("query_block"),
        F.col("id").alias("query_id"),
        F.col("vector").alias("query"),
    )
    stored = dealt(vectors).withColumn("block", every(blocks)).select(*key, "id", "vector")

    def matrix(table: pa.Table, column: str) -> np.ndarray:
        flat = table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.astype(np.int64).reshape(len(table), -1)

    def find(shard: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(shard) and len(wanted):
            rows, ids = matrix(shard, "vector"), shard["id"].to_numpy()
            tree = build_ball_tree(rows)
            for query, own, least in zip(
                matrix(wanted, "query"), wanted["query_id"].to_pylist(), wanted["least"].to_pylist()
            ):
                found += [(own, -minus_id, score) for score, minus_id in search(tree, rows, ids, query, own, k, least)]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "id", "score"), columns)})

    def searched(wanted: DataFrame) -> DataFrame:
        """`wanted` names the shard to search as query_shard."""
        pairs = stored.groupBy(key).cogroup(wanted.groupBy("query_width", "query_shard", "query_block"))
        return pairs.applyInArrow(find, "query_id long, id long, score long")

    at_home = staged(searched(asked.withColumns({"query_shard": F.col("home"), "least": F.lit(None).cast("long")})), "home_neighbours")
    floors = at_home.groupBy("query_id").agg(F.when(F.count("score") == k, F.min("score")).alias("least"))
    away = asked.join(floors, "query_id", "left").withColumn("query_shard", every(shards)).filter("query_shard != home")
    both = at_home.unionByName(searched(away)) if shards > 1 else at_home
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    found = exact_top_k(vectors, vectors.filter(F.col("id") % 50 == 0))
    return found.withColumnRenamed("id", "vec_id")
