"""The continuous alert job: strict decode, band lookup, alerts to day folders and the console.

A stateless chain.  Each micro-batch is decoded once; its rejected messages
and out-of-band readings are persisted, all others are let go, so memory holds
only what the three outputs need: rejected messages, alert JSON
lines under ``dt=<detection day>/batch=<id>/`` (a replayed batch rewrites its
own folder, so no line is duplicated), and one printed line per alert.
Printing happens on the executors, partition by partition, so no batch is
gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import alerts as al
from hourglass.operators import readings as rd
from hourglass.sources import sinks

# Progress is committed at least this often when running continuously.
COMMIT_INTERVAL = "60 seconds"


def _print_lines(rows) -> None:
    for row in rows:
        print(row[0], flush=False)


def _wall_clock():
    return F.lit(datetime.now(timezone.utc)).cast("timestamp")


def alert_batch_writer(bands: DataFrame, out_dir: str, reject_dir: str, console: bool = True,
                       clock: Callable[[], object] = _wall_clock) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        strict = rd.strict_decode(batch, keep=("topic", "partition", "offset"))
        noted = al.rejects_and_anomalies(strict, bands).persist()
        try:
            (rd.rejected(noted.drop("normal_min", "normal_max")).withColumn("batch", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(reject_dir))
            alerts = al.build_alerts(rd.accepted(noted), detected_at=clock())
            sinks.write_alert_files(alerts, out_dir, batch_id)
            if console:
                alerts.select(al.alert_text(alerts)).foreachPartition(_print_lines)
        finally:
            noted.unpersist()

    return process


def run_alerts(spark: SparkSession, envelope_stream: DataFrame, bands: DataFrame, out_dir: str, reject_dir: str,
               checkpoint: str, console: bool = True, available_now: bool = False):
    """Start the alert job; by default it runs continuously, committing every 60 seconds."""
    writer = (envelope_stream.writeStream
              .foreachBatch(alert_batch_writer(bands, out_dir, reject_dir, console))
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=COMMIT_INTERVAL).start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alert records decoded back from the JSON lines of the day folders."""
    from hourglass.schemas import ALERT_COLUMNS

    schema = ("alertId string, sensorId string, sensorType string, location string, value double, unit string, "
              "alertType string, threshold double, timestamp string, detectedAt string")
    lines = sinks.read_alert_files(spark, out_dir)
    return lines.select(F.from_json("value", schema, {"allowNonNumericNumbers": "true"}).alias("a")) \
        .select(*[F.col(f"a.{c}") for c in ALERT_COLUMNS])
