"""Text line sources for the word count: files (local, HDFS or object store) or given lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, with the file and a line id.

    ``line_id`` is unique but not dense (it encodes the input split).
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"), F.input_file_name().alias("path"), "value"))


def given_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    """A small DataFrame of literal lines, for examples and tests."""
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, value string")
