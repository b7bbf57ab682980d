"""Ingesting the envelope stream: resumable file ingestion and subscriptions from the newest offset."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hourglass.sources.envelope import end_offsets, envelope_file_stream, from_latest
from hourglass.schemas import ENVELOPE


def ingest(spark: SparkSession, envelope_stream: DataFrame, sink_dir: str, checkpoint: str) -> None:
    """Copy everything available to Parquet and stop; a later run resumes where this one ended.

    The file sink's own commit log makes the copy exactly-once: files of an
    interrupted batch are never listed by readers of ``sink_dir``.
    """
    query = (envelope_stream.writeStream.format("parquet")
             .option("path", sink_dir).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema(ENVELOPE).parquet(sink_dir)


def subscribe_latest(spark: SparkSession, landing_dir: str, group_dir: str) -> DataFrame:
    """A stream of the messages that land after the first start of consumer group ``group_dir``.

    At the group's first start the current end offset of every partition is
    saved under ``group_dir``; later starts reuse it, and the stream's own
    checkpoint then tracks progress.
    """
    marker = f"{group_dir}/start_offsets"
    try:
        start = spark.read.parquet(marker)
    except AnalysisException:
        landed = spark.read.schema(ENVELOPE).parquet(landing_dir)
        end_offsets(landed).write.mode("errorifexists").parquet(marker)
        start = spark.read.parquet(marker)
    return from_latest(envelope_file_stream(spark, landing_dir), start)
