"""Fixed schemas and names of the reading data model.

Nothing here is inferred from data: the topic source, the message envelope
and the stored table all have one explicit layout.
"""

from pyspark.sql import types as T

# The topic name the producers write to.
TOPIC = "temperatures"

# Columns of a topic source record (the layout of Spark's Kafka source).
TOPIC_SCHEMA = T.StructType(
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

# The message envelope: {"data":{"deviceId","location":{"latitude","longitude"},"temperature","time"}}
LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)
READING_SCHEMA = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("location", LOCATION_SCHEMA),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("time", T.LongType()),
    ]
)
ENVELOPE_SCHEMA = T.StructType([T.StructField("data", READING_SCHEMA)])

# The five leaves of a reading, in the order validation reports them.
LEAVES = ("deviceId", "latitude", "longitude", "temperature", "time")

# Columns of the stored table as SQL users see it: longitude before latitude,
# as in the store's column mapping, plus the day partition column.
TABLE_COLUMNS = ("id", "deviceId", "temperature", "longitude", "latitude", "time", "json", "day")

# Arrival order of a topic record; the greatest one wins a key.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")

# Short storage names of the parsed family.
SHORT_NAMES = {
    "deviceId": "de",
    "temperature": "te",
    "longitude": "lo",
    "latitude": "la",
    "time": "ts",
}

# Column families of the wide-column store: raw text goes to "r", the rest to "t".
PARSED_FAMILY = "t"
RAW_FAMILY = "r"
RAW_COLUMNS = ("json",)

# The store's SQL column mapping: row key, then family:qualifier per column;
# "#b" marks a binary-encoded number.
STORE_COLUMN_MAPPING = ":key,t:de,t:te#b,t:lo,t:la,t:ts,r:json"

# Flat backfill rows exported by field loggers.
BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("reading_no", T.LongType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("time", T.LongType()),
    ]
)

# A cell export of the wide-column store.
CELLS_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("version", T.LongType()),
    ]
)

# The producer's delivery log, one row per send attempt.
SEND_OUTCOMES_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("reading_time", T.LongType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)
