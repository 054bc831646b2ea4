"""Connected components of a graph that only exists as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back, which cuts their lineage."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's smallest node.

    Alternates two steps until the edges are stars: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both only need a
    minimum per node, so a node with very many edges is never gathered in one place.
    """
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = tuple(stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if state == before or not state[0]:
            break
        before = state
        both = stars.union(stars.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(down, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(moved.union(down.select("a", F.col("m").alias("b"))).distinct(), "edges")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
