"""Fixed schemas. Nothing in this package infers a schema from data."""

from pyspark.sql import types as T

# Columns of a message-log record as Spark's Kafka source yields them; archived
# logs keep the same columns in Parquet.
RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_KEY = ["topic", "partition", "offset"]

# The 22 fields of a JSON app event, in wire order.
EVENT_FIELDS = [
    "uuid",
    "user_id",
    "user_name",
    "request_time",
    "point_type",
    "category",
    "title",
    "action",
    "click",
    "is",
    "event_id",
    "platform",
    "ip",
    "lon",
    "lat",
    "ls",
    "product_id",
    "business_type",
    "business_id",
    "invest_id",
    "address",
    "type",
]

# Default field list of a declared event table.
DECLARED_FIELDS = ["user_id", "user_name", "request_time", "point_type", "category", "title", "action"]

# Positional screen records: six parts, keys ignored, position decides the column.
POSITIONAL_FIELDS = ["user_id", "page", "title", "point_type", "click", "request_time"]

CHAT_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

KEYWORD_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("keyword", T.StringType()),
    ]
)

FEATURE_WRITES_SCHEMA = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("n_points", T.LongType()),
        T.StructField("n_titles", T.LongType()),
        T.StructField("last_page", T.StringType()),
        T.StructField("win_start", T.TimestampType()),
        T.StructField("write_time", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

REGISTRY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("sql", T.StringType()),
        T.StructField("expiry_ms", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

QUERY_SPECS_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("fields", T.StringType()),
        T.StructField("types", T.StringType()),
        T.StructField("features", T.StringType()),
        T.StructField("sql", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "app_log": RAW_LOG_SCHEMA,
    "screen_log": RAW_LOG_SCHEMA,
    "chat_messages": CHAT_MESSAGES_SCHEMA,
    "keyword_updates": KEYWORD_UPDATES_SCHEMA,
    "feature_writes": FEATURE_WRITES_SCHEMA,
    "registry_log": REGISTRY_LOG_SCHEMA,
    "query_specs": QUERY_SPECS_SCHEMA,
}

LEADERBOARD_ITEM = T.StructType(
    [T.StructField("page", T.StringType()), T.StructField("count", T.LongType())]
)
