"""Broker envelope streams: Kafka where its connector is present, envelope files otherwise.

Both deliver the same six columns (topic, partition, offset, timestamp, key,
value), so every downstream operator is source-agnostic.  Progress (offsets,
or the list of files already read) lives in the streaming query's checkpoint,
which is what makes a restarted job read only new messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.schemas import ENVELOPE


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 group: str | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic (needs the spark-sql-kafka package on the classpath).

    ``starting_offsets`` applies only when the checkpoint holds no progress.
    ``group`` names the consumer group prefix the source uses.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group:
        reader = reader.option("groupIdPrefix", group)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*[f.name for f in ENVELOPE.fields])


def envelope_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream envelope Parquet files as they land in ``landing_dir`` (oldest first).

    The declared envelope schema is applied, never inferred.
    """
    reader = spark.readStream.schema(ENVELOPE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def end_offsets(envelope: DataFrame) -> DataFrame:
    """Per (topic, partition), the offset after the last message present."""
    return envelope.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start_offset"))


def from_latest(stream: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Deliver only messages at or after the offsets recorded when the subscription started.

    The offline stand-in for ``startingOffsets=latest``: a stream-static join
    with the (small, one row per partition) start offsets; partitions unknown
    at start are delivered from their beginning.
    """
    so = F.broadcast(start_offsets.select("topic", "partition", "start_offset"))
    return (stream.join(so, ["topic", "partition"], "left")
            .where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
            .drop("start_offset"))
