"""File sinks: alert JSON lines in day folders, delimited word counts, envelope files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.operators.alerts import alert_json
from hourglass.schemas import ENVELOPE
from hourglass.session import scratch_dir

# About 1 MiB of alert lines (~300 bytes each): files roll by row count, the
# closest Spark analogue of a size-based rolling policy.
ALERT_LINES_PER_FILE = 3500


def write_alert_files(alerts: DataFrame, out_dir: str, batch_id: int,
                      max_records_per_file: int = ALERT_LINES_PER_FILE) -> None:
    """Write alerts as UTF-8 JSON lines under ``dt=<yyyy-MM-dd of detectedAt>/batch=<id>/``.

    Dynamic partition overwrite makes the write idempotent per batch: a
    replayed micro-batch replaces its own files instead of adding lines.
    """
    lines = alerts.select(
        alert_json(alerts).alias("value"),
        F.substring("detectedAt", 1, 10).alias("dt"),
        F.lit(batch_id).cast("bigint").alias("batch"),
    )
    (lines.hint("rebalance", "dt", "batch").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("dt", "batch")
     .text(out_dir))


def read_alert_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alert lines read back with their day folder (``dt`` text) and file name."""
    return (spark.read.schema("value string, dt string, batch bigint").text(out_dir)
            .withColumn("file", F.input_file_name()))


def write_word_counts(counts: DataFrame, out_dir: str) -> None:
    """Save word counts, most frequent first, as CSV with a header.

    The range-partitioned sort keeps the order across part files.
    """
    (counts.orderBy(F.desc("count"), F.asc("word"))
     .write.mode("errorifexists").option("header", "true").csv(out_dir))


def write_envelope_files(messages: DataFrame, out_dir: str, topic: str = "readings", partitions: int = 12) -> None:
    """Publish keyed messages as envelope Parquet files (the offline stand-in for a topic).

    Messages of one key share a partition.  Offsets continue behind those that
    the folder holds, with gaps.
    """
    spark = messages.sparkSession
    try:
        last = spark.read.schema(ENVELOPE).parquet(out_dir).agg(F.max("offset")).first()[0]
    except AnalysisException:  # nothing is published there yet
        last = None
    first = 0 if last is None else last + 1
    messages.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + first).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "key",
        "value",
    ).write.mode("append").parquet(out_dir)


def publish_topic(messages: DataFrame, out_dir: str, topic: str, partitions: int = 3) -> None:
    """Publish keyed messages as envelope files with offsets 0, 1, 2, ... in every partition, without gaps.

    Messages with equal keys share a partition; those without a key are spread.
    Offsets continue behind those that the folder holds.  The messages are stored
    with a running number of the task that wrote them: then each task's messages are
    counted, and numbered from where the tasks before it end.
    """
    spark = messages.sparkSession
    staging = scratch_dir(spark, "published")
    dealt = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(partitions)).cast("int")
    messages.select(dealt.alias("partition"), "key", "value", F.monotonically_increasing_id().alias("_id")).write.parquet(staging)
    staged = spark.read.parquet(staging).withColumn("_task", F.shiftright("_id", 33))

    sizes = staged.groupBy("partition", "_task").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    try:
        held = spark.read.schema(ENVELOPE).parquet(out_dir)
    except AnalysisException:  # nothing is published there yet
        held = spark.createDataFrame([], ENVELOPE)
    ends = held.groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
    starts = sizes.withColumn("_before", F.coalesce(before, F.lit(0))).join(ends, "partition", "left")
    starts = starts.select("partition", "_task", (F.col("_before") + F.coalesce("_end", F.lit(0))).alias("_start"))
    place = F.row_number().over(Window.partitionBy("partition", "_task").orderBy("_id"))
    staged.withColumn("_place", place).join(starts, ["partition", "_task"]).select(
        F.lit(topic).alias("topic"), "partition", (F.col("_start") + F.col("_place") - 1).alias("offset"),
        F.current_timestamp().alias("timestamp"), "key", "value").write.mode("append").parquet(out_dir)


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish keyed messages (``key``, ``value`` bytes) to a Kafka topic (needs the Kafka connector)."""
    from hourglass.sources.connectors import kafka_sink_options

    messages.select("key", "value").write.format("kafka").options(**kafka_sink_options(servers, topic)).save()
