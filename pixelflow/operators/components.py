"""Connected components of graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelflow.session import new_path


def _written(df: DataFrame) -> DataFrame:
    path = new_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _joined_to_lowest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with `low`, the smallest of a and all its neighbours.

    The minima are combined before the shuffle and joined back, so that the edges of a hub are
    spread over tasks.
    """
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(_written(low), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b): the smallest node it is connected with.

    Alternates two steps until the edges stay the same: every node links its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of rounds grows with the
    square of the logarithm of the number of nodes at most, whatever the shape of the graph.
    Nodes are of any type that Spark can order. Edges with a null end are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.expr("a IS NULL OR b IS NULL").alias("open"))
    edges = _written(edges.filter("NOT open AND a <> b").select("a", "b").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _joined_to_lowest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _written(larger.distinct())
        smaller = _joined_to_lowest(larger)
        linked = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        edges = _written(linked.unionByName(smaller.select("a", F.col("low").alias("b"))).distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
