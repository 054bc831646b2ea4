"""Ingest: turn raw log records into typed event tables, quarantining rejects.

Both wire formats are parsed with built-in column expressions (no Python per
row). Parsing happens before the record de-duplication, so the shuffle that
removes exact copies carries only the parsed columns a caller keeps. A
generator fence (``evaluate_once``) keeps later filters out of the parse, so
each record is parsed once and then split into good rows and rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.json import parse_array, single_object
from pagetally.functions.text import strict_int, strict_long, strip_whitespace, utf8_text
from pagetally.functions.time import millis_to_timestamp
from pagetally.schemas import EVENT_FIELDS, POSITIONAL_FIELDS, RECORD_KEY

MALFORMED = "malformed"
MISSING_TIME = "missing_time"
BAD_TIME = "bad_time"
FIELD_COUNT = "field_count"

APP_EVENT_COLUMNS = (
    ["topic", "partition", "offset", "arrival_time"] + EVENT_FIELDS + ["event_time"]
)
SCREEN_EVENT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "arrival_time",
    "user_id",
    "page",
    "title",
    "point_type",
    "click",
    "request_time",
    "event_time",
]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "arrival_time", "value", "reason"]


PARSE_PARTITIONS = "pagetally.parse.partitions"


def spread_records(log: DataFrame, keys: list[str] = RECORD_KEY) -> DataFrame:
    """Deal a batch log over as many tasks as the session setting ``pagetally.parse.partitions`` says.

    Useful for a log archived as one file with one row group, which Spark can only
    read in one task. Unset, the log keeps its input splits and is not shuffled.
    """
    partitions = log.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return log if log.isStreaming or not partitions else log.repartition(int(partitions), *keys)


def evaluate_once(parsed: DataFrame) -> DataFrame:
    """Keep filters on parsed columns from being pushed into the parse.

    Catalyst pushes a filter below a projection by substituting each alias
    with its expression, so a later ``reason IS NULL AND point_type = ...``
    would re-run the JSON parse once per reference. Passing the row through a
    one-element ``inline`` generator stops that: filters over generated
    columns stay above the generator, so the parse runs once per record.
    """
    return parsed.select(F.inline(F.array(F.struct(*[F.col(c) for c in parsed.columns]))))


def parse_json_events(log: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Parse every record of a JSON event log; one row per input row.

    ``fields`` limits the event fields read from the JSON (request_time is
    always read, since it decides whether a record is good); by default all
    22 are read. Validity never depends on which fields are read.

    Columns: the event columns of ``APP_EVENT_COLUMNS`` plus ``value`` (UTF-8
    text) and ``reason`` (NULL for a good record, else malformed, missing_time
    or bad_time). Copies are not removed here. Select rows with ``good_rows``
    or ``rejected_rows``, which fence the parse so it runs once per record.
    """
    staged = spread_records(log).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_time"),
        utf8_text(F.col("value")).alias("value"),
    )
    wanted = EVENT_FIELDS if fields is None else [f for f in EVENT_FIELDS if f in set(fields) | {"request_time"}]
    staged = staged.withColumn("_arr", parse_array(F.col("value"), wanted))
    staged = staged.select(
        "topic", "partition", "offset", "arrival_time", "value",
        single_object(F.col("value"), F.col("_arr")).alias("_obj"),
    )
    rt_text = F.col("_obj.request_time")
    rt = strict_long(rt_text)
    reason = (
        F.when(F.col("_obj").isNull(), F.lit(MALFORMED))
        .when(rt_text.isNull(), F.lit(MISSING_TIME))
        .when(rt.isNull(), F.lit(BAD_TIME))
    )
    out_fields = [
        (rt if f == "request_time" else F.col(f"_obj.{f}")).alias(f) for f in wanted
    ]
    return staged.select(
        "topic",
        "partition",
        "offset",
        "arrival_time",
        *out_fields,
        millis_to_timestamp(rt).alias("event_time"),
        "value",
        reason.alias("reason"),
    )


def good_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct good records of a parsed log, with the requested columns.

    Exact copies share (topic, partition, offset) and every parsed value, so
    a hash ``distinct`` over the key and the requested columns keeps one of
    each. It aggregates map-side, and filters on those columns (a report's
    point_type test, say) are pushed below it by the optimizer.
    """
    keep = list(dict.fromkeys(RECORD_KEY + list(columns)))
    fenced = evaluate_once(parsed.select(*keep, "reason"))
    rows = fenced.filter(F.col("reason").isNull()).drop("reason").distinct()
    return rows.select(*columns)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Distinct rejected records of a parsed log: QUARANTINE_COLUMNS."""
    fenced = evaluate_once(parsed.select(*QUARANTINE_COLUMNS))
    return fenced.filter(F.col("reason").isNotNull()).distinct()


def ingest_json_events(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Good rows of a JSON event log: the typed 22-field event table.

    One row per distinct record (topic, partition, offset) whose value is one
    JSON object with a valid request_time; the same value at another offset
    is another row. ``columns`` limits the output (and the de-duplication) to
    the columns a report needs.
    """
    columns = columns or APP_EVENT_COLUMNS
    return good_rows(parse_json_events(log, [c for c in columns if c in EVENT_FIELDS]), columns)


def quarantine_json_events(log: DataFrame) -> DataFrame:
    """Distinct records of a JSON event log that cannot become events, with reason."""
    return rejected_rows(parse_json_events(log))


def split_json_events(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejects) from one parse of the log."""
    parsed = parse_json_events(log)
    return good_rows(parsed, APP_EVENT_COLUMNS), rejected_rows(parsed)


def _part_value(part):
    """Value of a 'key:value' part: text after the first ':', trimmed, one pair
    of enclosing double quotes removed; bare lower-case null is NULL."""
    raw = strip_whitespace(F.substring(part, F.instr(part, ":") + 1, F.lit(1 << 30)))
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    unquoted = F.when(quoted, F.substring(raw, 2, F.length(raw) - 2)).otherwise(raw)
    return F.when(raw == "null", F.lit(None).cast("string")).otherwise(unquoted)


def parse_positional_events(log: DataFrame) -> DataFrame:
    """Parse every record of a positional log; one row per input row.

    A value is '{p0, p1, p2, p3, p4, p5}' where each part is 'key:value' and
    position alone decides the column: user_id, page, title, point_type, click,
    request_time. Reasons, first that applies: malformed (NULL, or no braces),
    field_count (not six parts), malformed (a part without ':'), bad_time.
    """
    text = utf8_text(F.col("value"))
    trimmed = strip_whitespace(text)
    braced = trimmed.startswith("{") & trimmed.endswith("}") & (F.length(trimmed) >= 2)
    inner = F.when(braced, F.substring(trimmed, 2, F.length(trimmed) - 2))
    staged = spread_records(log).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_time"),
        text.alias("value"),
        braced.alias("_braced"),
        F.split(inner, ",", -1).alias("_parts"),
    )
    parts = F.col("_parts")
    six = F.size(parts) == 6
    all_keyed = F.forall(parts, lambda p: F.instr(p, ":") > 0)
    values = [_part_value(F.get(parts, i)) for i in range(6)]
    rt = strict_long(values[5])
    reason = (
        F.when(F.col("value").isNull() | ~F.coalesce(F.col("_braced"), F.lit(False)), F.lit(MALFORMED))
        .when(~six, F.lit(FIELD_COUNT))
        .when(~all_keyed, F.lit(MALFORMED))
        .when(rt.isNull(), F.lit(BAD_TIME))
    )
    cols = {
        "user_id": values[0],
        "page": values[1],
        "title": values[2],
        "point_type": values[3],
        "click": strict_int(values[4]),
        "request_time": rt,
    }
    return staged.select(
        "topic",
        "partition",
        "offset",
        "arrival_time",
        *[cols[f].alias(f) for f in POSITIONAL_FIELDS],
        millis_to_timestamp(rt).alias("event_time"),
        "value",
        reason.alias("reason"),
    )


def ingest_positional_events(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Good rows of a positional log: the six-field event table with event time."""
    return good_rows(parse_positional_events(log), columns or SCREEN_EVENT_COLUMNS)


def quarantine_positional_events(log: DataFrame) -> DataFrame:
    """Distinct records of a positional log that cannot become events, with reason."""
    return rejected_rows(parse_positional_events(log))


def split_positional_events(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = parse_positional_events(log)
    return good_rows(parsed, SCREEN_EVENT_COLUMNS), rejected_rows(parsed)


def quarantine_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a parsed log (with a ``reason`` column) into good rows and rejects."""
    good = parsed.filter(F.col("reason").isNull()).drop("reason", "value")
    bad = parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad


def declared_table(
    log: DataFrame, fields: list[str], types: list[str] | None = None
) -> DataFrame:
    """Project a JSON log onto a declared field list, all text, with arrival time.

    One row per distinct record whose value is exactly one JSON object, with or
    without request_time. Each field is text by the landing rule (NULL when
    absent); with ``types``, a field typed ``long`` becomes BIGINT (NULL unless
    an integer). Columns: topic, partition, offset, arrival_time, fields...
    """
    fields = [f.strip() for f in fields]
    types = [t.strip().lower() for t in types] if types else ["string"] * len(fields)
    staged = spread_records(log).select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival_time"),
        utf8_text(F.col("value")).alias("_text"),
    )
    staged = staged.withColumn("_arr", parse_array(F.col("_text"), fields))
    staged = staged.select(
        "topic", "partition", "offset", "arrival_time", single_object(F.col("_text"), F.col("_arr")).alias("_obj")
    )
    cols = []
    for name, kind in zip(fields, types + ["string"] * (len(fields) - len(types))):
        value = F.col("_obj").getField(name)
        cols.append((strict_long(value) if kind == "long" else value).alias(name))
    out = evaluate_once(
        staged.select("topic", "partition", "offset", "arrival_time", F.col("_obj").isNotNull().alias("_is_object"), *cols)
    )
    return out.filter(F.col("_is_object")).drop("_is_object").distinct()


__all__ = [
    "RECORD_KEY",
    "spread_records",
    "good_rows",
    "rejected_rows",
    "parse_json_events",
    "ingest_json_events",
    "quarantine_json_events",
    "split_json_events",
    "parse_positional_events",
    "ingest_positional_events",
    "quarantine_positional_events",
    "split_positional_events",
    "quarantine_malformed",
    "declared_table",
]
