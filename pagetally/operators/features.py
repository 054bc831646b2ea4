"""Per-user features in an expiring key -> field -> value hash.

Every write stores each feature column as text under its name: integers in
decimal, timestamps as 'yyyy-MM-dd HH:mm:ss' UTC, NULL kept as NULL. Later
writes overwrite field by field. A key lives ``ttl`` from its first write;
later writes do not extend it; the first write at or after the end starts a
new lifetime with an empty hash.

Lifetimes are a recurrence (start_{k+1} = first write >= start_k + ttl), so
they are computed without holding any key's writes in one place:

* time is cut into buckets of exactly ``ttl``. Two lifetime starts are at
  least ttl apart, so a bucket holds at most one start, and the lifetime of
  a write at t started in t's bucket or the one before;
* ``next(t)``, the first write at or after t + ttl, lies in the next bucket or
  is the first write of a later non-empty bucket; it is found with a window
  per (key, bucket) plus a per-key window over one row per bucket;
* a write that is the first in its bucket with no write in the ttl before it
  surely starts a lifetime (a seed). The remaining starts are the chain
  seed, next(seed), next(next(seed)), ... which pointer doubling finds in
  log2(chain length) rounds of equi-joins on (key, time); the lineage is cut
  each round with a reliable checkpoint.

A hot key's writes spread over its time buckets; no task holds a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pagetally.functions.time import format_in_zone
from pagetally.session import checkpoint_root

DEFAULT_TTL_SECONDS = 600
FEATURE_COLUMNS = ["user_name", "n_points", "n_titles", "last_page", "win_start"]


def as_feature_text(col: Column, data_type: T.DataType) -> Column:
    """A feature value as stored text; NULL stays NULL."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return format_in_zone(col.cast("timestamp"), "UTC")
    if isinstance(data_type, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def feature_entries(
    writes: DataFrame,
    key: str = "user_name",
    features: list[str] | None = None,
    time_col: str = "write_time",
    order_cols: list[str] | None = None,
) -> DataFrame:
    """Unpivot writes to (key, feature, value, written_at, _order); NULL keys rejected."""
    features = features or FEATURE_COLUMNS
    order_cols = order_cols or [time_col]
    types = {f.name: f.dataType for f in writes.schema.fields}
    entries = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), as_feature_text(F.col(f), types[f]).alias("value"))
            for f in features
        ]
    )
    return writes.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"),
        F.col(time_col).alias("written_at"),
        F.struct(*[F.col(c) for c in order_cols]).alias("_order"),
        F.explode(entries).alias("_e"),
    ).select("_key", F.col("_e.feature").alias("feature"), F.col("_e.value").alias("value"), "written_at", "_order")


def feature_upsert(
    writes: DataFrame,
    key: str = "user_name",
    features: list[str] | None = None,
    time_col: str = "write_time",
    order_cols: list[str] | None = None,
) -> DataFrame:
    """Latest value per key and feature, field by field, without expiry.

    Columns: <key>, feature, value, written_at. Replaying writes changes
    nothing: the winner per field is the greatest (write_time, seq).
    """
    order_cols = order_cols or [time_col, "seq"]
    entries = feature_entries(writes, key, features, time_col, order_cols)
    latest = entries.groupBy("_key", "feature").agg(
        F.max_by(F.struct("value", "written_at"), F.col("_order")).alias("_v")
    )
    return latest.select(
        F.col("_key").alias(key), "feature", F.col("_v.value").alias("value"), F.col("_v.written_at").alias("written_at")
    )


def _us(col: str) -> Column:
    return F.unix_micros(F.col(col))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def lifetime_starts(times: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Lifetime starts from distinct write times (columns _key, _t in micros).

    Returns (_key, _t) of every write time that starts a lifetime.
    """
    ttl = ttl_seconds * 1_000_000
    t = times.withColumn("_b", F.floor(F.col("_t") / F.lit(ttl)))
    summary = t.groupBy("_key", "_b").agg(F.min("_t").alias("_bmin"), F.max("_t").alias("_bmax"))

    # Seeds: first write of a bucket with nothing in the ttl before it.
    prev = summary.select("_key", (F.col("_b") + 1).alias("_b"), F.col("_bmax").alias("_prev_max"))
    seeds = (
        summary.join(prev, ["_key", "_b"], "left")
        .filter(F.col("_prev_max").isNull() | (F.col("_prev_max") < F.col("_bmin") - F.lit(ttl)))
        .select("_key", F.col("_bmin").alias("_t"))
    )

    # next(t): first write >= t + ttl. Candidates in bucket b+1 via a window
    # over that bucket's writes and the queries aimed at it ...
    queries = t.select("_key", (F.col("_b") + 1).alias("_b"), (F.col("_t") + F.lit(ttl)).alias("_q"), F.col("_t").alias("_src"))
    mixed = t.select("_key", "_b", F.col("_t").alias("_q"), F.lit(None).cast("long").alias("_src"), F.col("_t").alias("_data")).unionByName(
        queries.withColumn("_data", F.lit(None).cast("long"))
    )
    forward = Window.partitionBy("_key", "_b").orderBy(
        "_q", F.col("_src").isNull()
    ).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    in_next = (
        mixed.withColumn("_hit", F.first("_data", ignorenulls=True).over(forward))
        .filter(F.col("_src").isNotNull())
        .select("_key", F.col("_src").alias("_t"), (F.col("_b") - 1).alias("_b"), "_hit")
    )
    # ... else the first write of the first non-empty bucket after b+1 (a
    # window over one row per non-empty bucket of the key).
    after = Window.partitionBy("_key").orderBy("_b").rangeBetween(2, Window.unboundedFollowing)
    later_min = summary.select("_key", "_b", F.min("_bmin").over(after).alias("_later"))
    nxt = in_next.join(later_min, ["_key", "_b"], "left").select(
        "_key", "_t", F.coalesce("_hit", "_later").alias("_next")
    )
    nxt = _checkpoint(nxt)

    # Pointer doubling from the seeds.
    starts = _checkpoint(seeds.distinct())
    jump = nxt.filter(F.col("_next").isNotNull())
    while True:
        reached = starts.join(jump, ["_key", "_t"]).select("_key", F.col("_next").alias("_t"))
        grown = _checkpoint(starts.unionByName(reached).distinct())
        if grown.count() == starts.count():
            return starts
        starts = grown
        j2 = jump.alias("a").join(
            jump.alias("b"), (F.col("a._key") == F.col("b._key")) & (F.col("a._next") == F.col("b._t"))
        ).select(F.col("a._key").alias("_key"), F.col("a._t").alias("_t"), F.col("b._next").alias("_next"))
        jump = _checkpoint(j2)


def assign_lifetimes(
    writes: DataFrame, key: str, time_col: str, ttl_seconds: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Adds _start (micros) to every write with a non-NULL key: its lifetime start."""
    ttl = ttl_seconds * 1_000_000
    keyed = writes.filter(F.col(key).isNotNull()).withColumn("_key", F.col(key)).withColumn("_t", _us(time_col))
    times = keyed.select("_key", "_t").distinct()
    starts = lifetime_starts(times, ttl_seconds).withColumn("_b", F.floor(F.col("_t") / F.lit(ttl)))
    # The lifetime of a write at t began in t's bucket or the one before.
    here = starts.select("_key", "_b", F.col("_t").alias("_s0"))
    before = starts.select("_key", (F.col("_b") + 1).alias("_b"), F.col("_t").alias("_s1"))
    with_b = keyed.withColumn("_b", F.floor(F.col("_t") / F.lit(ttl)))
    joined = with_b.join(here, ["_key", "_b"], "left").join(before, ["_key", "_b"], "left")
    start = F.when(F.col("_s0").isNotNull() & (F.col("_s0") <= F.col("_t")), F.col("_s0")).otherwise(F.col("_s1"))
    return joined.withColumn("_start", start).drop("_b", "_s0", "_s1")


def feature_expiry(
    writes: DataFrame,
    key: str = "user_name",
    time_col: str = "write_time",
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
) -> DataFrame:
    """One row per key and lifetime.

    Columns: <key>, lifetime_start, lifetime_end, n_writes (exact copies
    included).
    """
    assigned = assign_lifetimes(writes, key, time_col, ttl_seconds)
    per = assigned.groupBy("_key", "_start").agg(F.count(F.lit(1)).alias("n_writes"))
    start_ts = F.timestamp_micros(F.col("_start"))
    return per.select(
        F.col("_key").alias(key),
        start_ts.alias("lifetime_start"),
        F.timestamp_micros(F.col("_start") + F.lit(ttl_seconds * 1_000_000)).alias("lifetime_end"),
        "n_writes",
    )


def live_features(
    writes: DataFrame,
    key: str = "user_name",
    features: list[str] | None = None,
    time_col: str = "write_time",
    order_cols: list[str] | None = None,
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
    as_of: Column | None = None,
    with_expired: bool = False,
) -> DataFrame:
    """The expiring hash as it stands at ``as_of`` (default: the latest write).

    Only writes at or before as_of count. Per key, the latest lifetime that
    started at or before as_of is live when as_of < start + ttl; each feature
    holds the value of its last write in that lifetime. ``with_expired`` keeps the last
    lifetime of keys that are no longer live.
    Columns: <key>, feature, value, written_at, expires_at.
    """
    order_cols = order_cols or [time_col]
    if as_of is None:
        as_of = F.lit(writes.agg(F.max(time_col)).first()[0])
    ttl = ttl_seconds * 1_000_000
    upto = writes.filter(F.col(time_col) <= as_of)
    if not with_expired:
        # A key without a write in the last ttl is not live, so its history is not needed.
        recent = upto.filter(F.unix_micros(time_col) > F.unix_micros(as_of) - F.lit(ttl))
        upto = upto.join(recent.select(key).distinct(), key, "left_semi")
    assigned = assign_lifetimes(upto, key, time_col, ttl_seconds)
    latest = assigned.groupBy("_key").agg(F.max("_start").alias("_start"))
    live = latest if with_expired else latest.filter(F.unix_micros(as_of) < F.col("_start") + F.lit(ttl))
    in_live = assigned.join(live, ["_key", "_start"], "left_semi")
    entries = feature_entries(in_live.drop("_key"), key, features, time_col, order_cols + ["_start"])
    entries = entries.withColumn("_start", F.col("_order._start"))
    newest = entries.groupBy("_key", "feature").agg(
        F.max_by(F.struct("value", "written_at", "_start"), F.col("_order")).alias("_v")
    )
    return newest.select(
        F.col("_key").alias(key),
        "feature",
        F.col("_v.value").alias("value"),
        F.col("_v.written_at").alias("written_at"),
        F.timestamp_micros(F.col("_v._start") + F.lit(ttl)).alias("expires_at"),
    )
