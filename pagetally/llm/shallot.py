"""Exact centroid clustering of vectors with few distance computations per round.

Every vector remembers its nearest and second-nearest centroid, an upper bound on the
distance to the first and a lower bound on the distance to all others. Centroids move
between rounds, and the bounds move with them; while the upper bound stays below the
lower one, a vector keeps its centroid unseen. Otherwise its search starts at the closer
of the two remembered centroids and visits that one's neighbours from near to far. A
neighbour farther away than the distance to the start plus the distance to the second
best so far ends the search, and this limit shrinks with every better centroid found.

Components are integers and distances are compared as exact squares; the bounds are
rounded outwards, so they never decide a tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.session import run_folder

#: Larger components could make a squared distance overflow 64 bits.
LARGEST = 1 << 27
ROUND_UP, ROUND_DOWN = 1 + 1e-9, 1 - 1e-9
STATE = "id {id}, vector array<int>, cluster int, other int, upper double, lower double"


class Centroids:
    """Centroids with each one's neighbours in order of distance."""

    def __init__(self, places: np.ndarray, before: np.ndarray | None = None):
        self.places = places
        apart = np.sqrt(np.stack([self.squares(places, np.full(len(places), j)) for j in range(len(places))]).astype(float))
        self.order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.apart = np.take_along_axis(apart, self.order, 1) * ROUND_DOWN
        moved = np.zeros(len(places)) if before is None else np.sqrt(((places - before) ** 2).sum(1).astype(float))
        self.moved = moved * ROUND_UP
        others = np.tile(self.moved, (len(places), 1))
        np.fill_diagonal(others, 0)
        self.others_moved = others.max(1)

    def squares(self, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Exact squared distance of each vector to its chosen centroid."""
        apart = vectors - self.places[chosen]
        return np.einsum("ij,ij->i", apart, apart)

    def search(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """(nearest, its squared distance, second nearest, its squared distance) of each vector.

        Of equally distant centroids the one with the smaller number is nearer.
        """
        best, best_square = first.copy(), self.squares(vectors, first)
        if len(self.places) == 1:
            return best, best_square, best, np.full(len(best), np.iinfo(np.int64).max)
        next_best, next_square = second.copy(), self.squares(vectors, second)
        swap = (next_square < best_square) | ((next_square == best_square) & (next_best < best))
        best[swap], next_best[swap] = next_best[swap], best[swap]
        best_square[swap], next_square[swap] = next_square[swap], best_square[swap]
        start, reach = best.copy(), np.sqrt(best_square.astype(float))
        seen = next_best.copy()
        open_ = np.arange(len(vectors))
        for rank in range(self.order.shape[1]):
            ball = (reach[open_] + np.sqrt(next_square[open_].astype(float))) * ROUND_UP
            open_ = open_[self.apart[start[open_], rank] <= ball]
            if not len(open_):
                break
            found = self.order[start[open_], rank]
            rows, found = open_[found != seen[open_]], found[found != seen[open_]]
            square = self.squares(vectors[rows], found)
            nearer = (square < best_square[rows]) | ((square == best_square[rows]) & (found < best[rows]))
            won = rows[nearer]
            next_best[won], next_square[won] = best[won], best_square[won]
            best[won], best_square[won] = found[nearer], square[nearer]
            closer = ~nearer & (square < next_square[rows])
            next_best[rows[closer]], next_square[rows[closer]] = found[closer], square[closer]
        return best, best_square, next_best, next_square

    def assign(self, vectors: np.ndarray, cluster: np.ndarray, other: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """The remembered columns after the centroids have moved here."""
        upper = upper + self.moved[cluster]
        lower = lower - self.others_moved[cluster]
        unsure = np.flatnonzero(~(upper * ROUND_UP < lower))
        tight = np.sqrt(self.squares(vectors[unsure], cluster[unsure]).astype(float)) * ROUND_UP
        upper[unsure] = tight
        unsure = unsure[~(tight < lower[unsure])]
        best, square, second, next_square = self.search(vectors[unsure], cluster[unsure], other[unsure])
        cluster, other = cluster.copy(), other.copy()
        cluster[unsure], other[unsure] = best, second
        upper[unsure] = np.sqrt(square.astype(float)) * ROUND_UP
        lower[unsure] = np.sqrt(next_square.astype(float)) * ROUND_DOWN
        return cluster, other, upper, lower


def whole_vectors(df: DataFrame, dimensions: int, scale: int, key: str, vector: str) -> DataFrame:
    """(id, vector) with integer components floor(scale * x), of the rows that can be clustered."""
    rows = df.select(F.col(key).alias("id"), F.col(vector).alias("v")).where(F.size(F.col("v")) == dimensions)
    rows = rows.where(F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST), F.lit(False))))
    return rows.select("id", F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cluster_vectors(
    df: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
    seed: int = 3, key: str = "vec_id", vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """((key, cluster, distance) per vector, final centroids as integers).

    Only vectors with exactly ``dimensions`` components take part, none of them NULL,
    NaN or so large that floor(scale * x) reaches 2**27. The first centroids are the
    vectors whose keys have the smallest SHA-256 of "seed:key"; with fewer vectors than
    ``clusters`` there are fewer centroids, without any none. Each round assigns every vector
    to the nearest centroid (ties: the smaller number) and moves centroids to the floor of
    their vectors' mean; a centroid without vectors stays. ``distance`` is the squared
    distance in scaled units. Repeated rows count each.

    A round reads and writes every vector once, next to its bounds, in the shared folder;
    the round before is deleted then. Only the centroids and their sums reach the driver.
    """
    spark = df.sparkSession
    kept = whole_vectors(df, dimensions, scale, key, vector)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    places = np.array([r["vector"] for r in first], np.int64).reshape(-1, dimensions)
    kind = kept.schema["id"].dataType.simpleString()
    if not len(places):
        return spark.createDataFrame([], f"`{key}` {kind}, cluster int, distance long"), places
    state = kept.select(
        "*", F.lit(0).alias("cluster"), F.lit(min(1, len(places) - 1)).alias("other"),
        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"),
    )
    before, last = None, None
    for number in range(rounds + 1):
        shared = spark.sparkContext.broadcast(Centroids(places, before))

        def assign(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _matrix(batch.column(1), dimensions)
                remembered = [c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]]
                columns = [pa.array(c) for c in shared.value.assign(vectors, *remembered)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=batch.schema.names)

        folder = run_folder(spark, "clusters")
        state.mapInArrow(assign, STATE.format(id=kind)).write.parquet(folder)
        state = spark.read.parquet(folder)
        if last:
            _delete(spark, last)
        last = folder
        if number < rounds:
            sums = ", ".join(f"sum(vector[{i}])" for i in range(dimensions))
            means = state.groupBy("cluster").agg(F.count("*").alias("n"), F.expr(f"array({sums})").alias("total")).collect()
            before, places = places, places.copy()
            for row in means:
                places[row["cluster"]] = np.array(row["total"]) // row["n"]
    final = spark.sparkContext.broadcast(Centroids(places))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            square = final.value.squares(_matrix(batch.column(1), dimensions), batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(square)], names=["id", "cluster", "distance"])

    found = state.select("id", "vector", "cluster").mapInArrow(measure, f"id {kind}, cluster int, distance long")
    return found.select(F.col("id").alias(key), "cluster", "distance"), places
