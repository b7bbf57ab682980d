"""Word counts of text lines: tokens, counts, totals, rankings and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.tokens import tokens
from hourglass.operators.ranking import ranked



def _order():
    """Frequency order: count descending, then word ascending by code point."""
    return [F.desc("count"), F.asc("word")]


def tokenize(lines: DataFrame, text_col: str = "value", id_col: str = "line_id") -> DataFrame:
    """One row per token: line id, 0-based position among the line's tokens, word."""
    return lines.select(id_col, F.posexplode(tokens(F.col(text_col))).alias("position", "word"))


def word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """(word, count) over all lines; partial aggregation absorbs the frequent words map-side."""
    words = lines.select(F.explode(tokens(F.col(text_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_totals(counts: DataFrame) -> DataFrame:
    """Total and distinct words; 0 and 0 with no words at all."""
    return counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_words"),
                      F.count(F.lit(1)).alias("distinct_words"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words, ties by word (a distributed top-k)."""
    return counts.orderBy(*_order()).limit(k)


def word_ranking(counts: DataFrame) -> DataFrame:
    """Every word with its unique rank in (count desc, word asc) order."""
    return ranked(counts, _order()).select("rank", "word", "count")


def approx_distinct_words(lines: DataFrame, text_col: str = "value", rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, ~1% relative error)."""
    words = lines.select(F.explode(tokens(F.col(text_col))).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).alias("distinct_words_estimate"))
