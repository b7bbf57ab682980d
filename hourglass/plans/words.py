"""Word count jobs over landed text lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import words as wd
from hourglass.session import scratch_dir
from hourglass.sources import sinks, tables

log = logging.getLogger(__name__)


def word_count_job(spark: SparkSession, folder: str, out_dir: str | None = None, show: int = 20) -> DataFrame:
    """The batch word count: count words, save them (most frequent first), report lines, top words, totals.

    Lines are counted while they are read for the word counts.  These are
    written once; the save, the report and the result all read them from there.
    """
    out_dir = out_dir or scratch_dir(spark, "word-counts")
    lines_seen = Observation("lines")
    lines = tables.text_lines(spark, folder).observe(lines_seen, F.count(F.lit(1)).alias("lines"))
    counted = wd.word_counts(lines)
    counts_dir = scratch_dir(spark, "counted-words")
    counted.write.parquet(counts_dir)
    counts = spark.read.schema(counted.schema).parquet(counts_dir)
    sinks.write_word_counts(counts, out_dir)
    totals = wd.word_totals(counts).first()
    log.info("input lines: %s", lines_seen.get.get("lines"))
    log.info("top %d words: %s", show, [tuple(r) for r in wd.top_words(counts, show).collect()])
    log.info("total words: %s, distinct words: %s", totals["total_words"], totals["distinct_words"])
    return counts


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return wd.tokenize(tables.text_lines(spark, folder))


def word_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return wd.word_ranking(wd.word_counts(tables.text_lines(spark, folder)))


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    return wd.word_totals(wd.word_counts(tables.text_lines(spark, folder)))


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return wd.top_words(wd.word_counts(tables.text_lines(spark, folder)), k)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return wd.approx_distinct_words(tables.text_lines(spark, folder))
