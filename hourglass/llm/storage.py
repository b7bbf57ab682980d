"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourglass.session import scratch_dir, shuffles_freed


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read again, so that a lost executor costs no recomputation.

    Shuffle files of the write go as soon as it ends: nothing reads them any more.
    """
    path = scratch_dir(df.sparkSession, label)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
