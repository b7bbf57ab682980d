"""Declared schemas: payloads are always read with a fixed schema, never inferred."""

from pyspark.sql import types as T

# The six fields of a reading payload as the producer writes them.
READING_FIELDS = ["sensor_id", "sensor_type", "location", "value", "unit", "timestamp"]
READING_STRING_FIELDS = ["sensor_id", "sensor_type", "location", "unit", "timestamp"]

READING = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Broker envelope as a Kafka source delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The hourly statistics table, in its declared column order.
STATS_KEYS = ["window_start", "sensor_id", "sensor_type", "location"]
HOURLY_STATS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("avg_value", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("stddev_value", T.DoubleType()),
        T.StructField("reading_count", T.LongType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
HOURLY_STATS_COLUMNS = [f.name for f in HOURLY_STATS.fields]
STATS_VALUE_COLUMNS = [c for c in HOURLY_STATS_COLUMNS if c not in STATS_KEYS]

# Alert record; the JSON files use these camelCase names.
ALERT_COLUMNS = [
    "alertId", "sensorId", "sensorType", "location", "value", "unit",
    "alertType", "threshold", "timestamp", "detectedAt",
]

_APP = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("cores", T.LongType()),
        T.StructField("memoryperslave", T.LongType()),
        T.StructField("starttime", T.LongType()),
    ]
)
_WORKER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("port", T.LongType()),
        T.StructField("cores", T.LongType()),
        T.StructField("memory", T.LongType()),
        T.StructField("state", T.StringType()),
    ]
)
# Status document of a cluster master, as its JSON endpoint returns it.
CLUSTER_STATUS = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("cores", T.LongType()),
        T.StructField("coresused", T.LongType()),
        T.StructField("memory", T.LongType()),
        T.StructField("memoryused", T.LongType()),
        T.StructField("aliveworkers", T.LongType()),
        T.StructField("workers", T.ArrayType(_WORKER)),
        T.StructField("activeapps", T.ArrayType(_APP)),
        T.StructField("completedapps", T.ArrayType(_APP)),
    ]
)
WORKER_FIELDS = [f.name for f in _WORKER.fields]

APP_COLUMNS = ["snapshot_id", "id", "name", "state", "cores", "memory_per_executor", "submitted_time"]
