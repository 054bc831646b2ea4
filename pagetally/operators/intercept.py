"""Keyword interception over chat messages.

A message hits when its text contains the keyword as a literal,
case-sensitive substring. The active keyword changes over time: an update
applies to messages with ``ts >= update.ts`` and, among updates at the same
ts, the highest seq wins; before any update the initial keyword holds.

Finding each message's active update is an as-of join. Spark has none, and
broadcasting the update history is only safe while it is small, so it is
built from grouping and windows of bounded size:

* messages and updates are cut into time buckets;
* every bucket gets a carry-in row: the last update of all earlier buckets,
  from a per-bucket summary (one row per bucket, bounded by time span);
* per (bucket, salt), updates of the bucket, the carry-in and that salt's
  messages are sorted by (ts, updates first, seq) and each message takes the
  last update seen. Messages are spread over ``salts`` sub-partitions per
  bucket (updates and the carry-in are copied to each), so a bucket holding a
  third of all messages still splits over many tasks. No pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagetally.functions.text import literal_contains

INITIAL_KEYWORD = "java"
DEFAULT_BUCKET_SECONDS = 3600
DEFAULT_SALTS = 8


def keyword_intercept(messages: DataFrame, keyword: str = INITIAL_KEYWORD) -> DataFrame:
    """Messages whose text contains one fixed keyword; keyword is the reason.

    Columns: id, ts, text, keyword.
    """
    return messages.filter(literal_contains(F.col("text"), F.lit(keyword))).select(
        "id", "ts", "text", F.lit(keyword).alias("keyword")
    )


def _bucket(ts_col: str, bucket_seconds: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(bucket_seconds * 1_000_000))


def label_active_keyword(
    messages: DataFrame,
    updates: DataFrame,
    initial: str = INITIAL_KEYWORD,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Every message row with its active keyword and whether it hits.

    Columns: id, ts, text, keyword, update_seq (NULL while the initial
    keyword holds), hit.
    """
    upd = updates.select(
        _bucket("ts", bucket_seconds).alias("_b"),
        F.col("ts"),
        F.col("seq"),
        F.struct(F.col("seq").alias("seq"), F.col("keyword").alias("keyword")).alias("_u"),
    )
    msg = messages.select(
        _bucket("ts", bucket_seconds).alias("_b"),
        F.pmod(F.xxhash64("id", "ts", "text"), F.lit(salts)).cast("int").alias("_salt"),
        "id",
        "ts",
        "text",
    )
    # Last update of each bucket, then the last one before each bucket.
    per_bucket = upd.groupBy("_b").agg(F.max_by("_u", F.struct("ts", "seq")).alias("_last"))
    buckets = msg.select("_b").distinct().join(per_bucket, "_b", "full_outer")
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    initial_u = F.struct(F.lit(None).cast("bigint").alias("seq"), F.lit(initial).alias("keyword"))
    carry = buckets.select(
        "_b", F.coalesce(F.last("_last", ignorenulls=True).over(earlier), initial_u).alias("_u")
    )
    salt_ids = F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt")
    null_ts = F.lit(None).cast("timestamp")
    rows = (
        carry.select("_b", salt_ids, null_ts.alias("ts"), F.lit(0).alias("_kind"),
                     F.lit(None).cast("bigint").alias("seq"), "_u",
                     F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("text"))
        .unionByName(
            upd.select("_b", salt_ids, "ts", F.lit(1).alias("_kind"), "seq", "_u",
                       F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("text"))
        )
        .unionByName(
            msg.select("_b", "_salt", "ts", F.lit(2).alias("_kind"), F.lit(None).cast("bigint").alias("seq"),
                       F.lit(None).cast(upd.schema["_u"].dataType).alias("_u"), "id", "text")
        )
    )
    ordered = Window.partitionBy("_b", "_salt").orderBy(
        F.col("ts").asc_nulls_first(), "_kind", "seq"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = rows.withColumn("_active", F.last("_u", ignorenulls=True).over(ordered)).filter(
        F.col("_kind") == 2
    )
    return labelled.select(
        "id",
        "ts",
        "text",
        F.col("_active.keyword").alias("keyword"),
        F.col("_active.seq").alias("update_seq"),
        literal_contains(F.col("text"), F.col("_active.keyword")).alias("hit"),
    )


def dynamic_keyword_intercept(
    messages: DataFrame,
    updates: DataFrame,
    initial: str = INITIAL_KEYWORD,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Messages that contain the keyword active at their time.

    Columns: id, ts, text, keyword, update_seq.
    """
    labelled = label_active_keyword(messages, updates, initial, bucket_seconds, salts)
    return labelled.filter("hit").drop("hit")


def hit_rows(hits: DataFrame) -> DataFrame:
    """Hits as feed rows: kind 'hit', ref_id = message id, ts, keyword, text."""
    return hits.select(F.lit("hit").alias("kind"), F.col("id").alias("ref_id"), "ts", "keyword", "text")


def ack_rows(updates: DataFrame) -> DataFrame:
    """One acknowledgement per update row: kind 'ack', ref_id = seq, ts, keyword."""
    return updates.select(
        F.lit("ack").alias("kind"),
        F.col("seq").alias("ref_id"),
        "ts",
        "keyword",
        F.lit(None).cast("string").alias("text"),
    )


def intercept_feed(hits: DataFrame, updates: DataFrame) -> DataFrame:
    """One feed of hits and one acknowledgement per update row, even when the
    keyword is unchanged. Columns: kind ('hit' or 'ack'), ref_id, ts, keyword, text.
    """
    return hit_rows(hits).unionByName(ack_rows(updates))


def keyword_periods(
    updates: DataFrame, initial: str = INITIAL_KEYWORD, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Periods in which one keyword was active.

    One initial period (update_seq NULL, from_ts NULL) and one per update row
    not beaten by a higher seq at the same ts; a period ends at the next
    active update's ts. The next ts is found inside time buckets, with the
    first ts of the next non-empty bucket as the fallback (a window over one
    row per bucket). Columns: update_seq, keyword, from_ts, to_ts.
    """
    active = updates.groupBy("ts").agg(
        F.max_by(F.struct("seq", "keyword"), F.col("seq")).alias("_u")
    ).select(F.col("_u.seq").alias("update_seq"), F.col("_u.keyword").alias("keyword"), F.col("ts").alias("from_ts"))
    active = active.withColumn("_b", _bucket("from_ts", bucket_seconds))
    firsts = active.groupBy("_b").agg(F.min("from_ts").alias("_first"))
    later = Window.orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    next_first = firsts.select("_b", F.min("_first").over(later).alias("_next_bucket_first"))
    in_bucket = Window.partitionBy("_b").orderBy("from_ts")
    periods = (
        active.withColumn("_lead", F.lead("from_ts").over(in_bucket))
        .join(next_first, "_b")
        .select(
            "update_seq",
            "keyword",
            "from_ts",
            F.coalesce("_lead", "_next_bucket_first").alias("to_ts"),
        )
    )
    first_ts = active.agg(F.min("from_ts").alias("to_ts"))
    initial_row = first_ts.select(
        F.lit(None).cast("bigint").alias("update_seq"),
        F.lit(initial).alias("keyword"),
        F.lit(None).cast("timestamp").alias("from_ts"),
        "to_ts",
    )
    return initial_row.unionByName(periods)


def keyword_hit_counts(
    messages: DataFrame,
    updates: DataFrame,
    initial: str = INITIAL_KEYWORD,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Messages seen and intercepted per keyword period.

    Columns: update_seq, keyword, from_ts, to_ts, n_messages, n_hits.
    """
    labelled = label_active_keyword(messages, updates, initial, bucket_seconds, salts)
    counts = labelled.groupBy(F.col("update_seq").alias("_seq")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if("hit").alias("n_hits")
    )
    periods = keyword_periods(updates, initial, bucket_seconds)
    joined = periods.join(counts, periods["update_seq"].eqNullSafe(counts["_seq"]), "left")
    return joined.select(
        "update_seq",
        "keyword",
        "from_ts",
        "to_ts",
        F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
        F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"),
    )


def keyword_what_if(messages: DataFrame, updates: DataFrame, initial: str = INITIAL_KEYWORD) -> DataFrame:
    """For the initial keyword and every keyword ever sent: messages it would hit.

    Each distinct text is cut into its substrings of the few lengths that keywords
    have, which then join the keywords by equality; a text that holds a keyword twice
    counts once. The empty keyword hits every text. Columns: keyword, n_updates, n_hits.
    """
    spark = messages.sparkSession
    sent = updates.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_updates"))
    initial_df = spark.createDataFrame([(initial,)], "keyword string")
    keywords = sent.join(initial_df, "keyword", "full_outer").select(
        "keyword", F.coalesce("n_updates", F.lit(0)).cast("bigint").alias("n_updates")
    )
    texts = messages.filter(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("_rows"))
    lengths = [r[0] for r in keywords.where("keyword <> ''").select(F.length("keyword")).distinct().collect()]
    # Every substring of n code points, in one pass over the text.
    of_length = lambda n: F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{n}}}))."), F.lit(1))
    pieces = F.array_distinct(F.concat(F.array().cast("array<string>"), *[of_length(n) for n in sorted(lengths)]))
    # A few MB of texts give many times as many substrings, so the texts are dealt over all cores.
    texts = texts.repartition(4 * spark.sparkContext.defaultParallelism)
    held = texts.select("_rows", F.explode(pieces).alias("keyword"))
    hits = held.join(keywords.select("keyword"), "keyword", "left_semi").groupBy("keyword").agg(F.sum("_rows").alias("n_hits"))
    everything = texts.agg(F.sum("_rows").alias("n_hits")).select(F.lit("").alias("keyword"), "n_hits")
    return keywords.join(hits.unionByName(everything), "keyword", "left").select(
        "keyword", "n_updates", F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits")
    )
