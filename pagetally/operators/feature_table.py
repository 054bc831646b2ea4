"""A feature table on files: key -> feature -> value, written by change and read by key.

Rows lie in buckets by a hash of their key, so a lookup reads one bucket. A write adds the
changed rows under its own version number and touches nothing else; the same version
written again replaces its own rows. Readers take the newest row of each key and feature.
``compact`` folds all versions so far into one; a reader uses it once it is complete, and
older files may then be deleted by the storage's retention rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.sources.tables import path_exists

ENTRY = "key string, feature string, value string, written_at timestamp, expires_at timestamp, seq bigint"


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def newest(entries: DataFrame) -> DataFrame:
    """Per key and feature the entry with the latest write time, then the highest ``seq``."""
    rest = ["value", "written_at", "expires_at", "seq"]
    found = entries.groupBy("key", "feature").agg(F.max_by(F.struct(*rest), F.struct("written_at", "seq")).alias("e"))
    return found.select("key", "feature", *[f"e.{c}" for c in rest])


@dataclass(frozen=True)
class FeatureTable:
    """The table in a folder; its number of buckets never changes."""

    path: str
    buckets: int = 64

    def write(self, entries: DataFrame, version: int) -> None:
        """Add entries (``ENTRY``'s columns); rows without a key are rejected."""
        typed = entries.selectExpr(*[f"cast({c} as {kind}) as {c}" for c, kind in map(str.split, ENTRY.split(", "))])
        self._store(newest(typed.where("key is not null")), f"{self.path}/changes/version={version}")

    def read(self, spark: SparkSession, keys: list[str] | None = None) -> DataFrame:
        """The current entries, of all keys or of some; expired ones are included."""
        base = self._compacted(spark)
        changes = self._rows(spark, "changes").where(F.col("version") > base)
        rows = changes if base < 0 else changes.union(self._rows(spark, "compacted").where(F.col("version") == base))
        if keys is not None:
            rows = rows.where(F.col("bucket").isin([bucket_of(F.lit(k), self.buckets) for k in keys]) & F.col("key").isin(keys))
        return newest(rows)

    def compact(self, spark: SparkSession, version: int) -> None:
        """Fold all changes up to ``version``, the last one written, into one set of files."""
        self._store(self.read(spark), f"{self.path}/compacted/version={version}")

    def _store(self, entries: DataFrame, folder: str) -> None:
        placed = entries.withColumn("bucket", bucket_of(F.col("key"), self.buckets))
        placed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)

    def _rows(self, spark: SparkSession, part: str) -> DataFrame:
        return spark.read.schema(f"{ENTRY}, version bigint, bucket int").parquet(f"{self.path}/{part}")

    def _compacted(self, spark: SparkSession) -> int:
        """The newest complete compaction, or -1."""
        folder = f"{self.path}/compacted"
        if not path_exists(spark, folder):
            return -1
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        versions = sorted((int(f.getPath().getName().split("=")[1]) for f in found), reverse=True)
        return next((v for v in versions if path_exists(spark, f"{folder}/version={v}/_SUCCESS")), -1)
