"""Operators on texts keep what a Python worker holds at once small."""

import pandas as pd
import pytest

from hourglass.llm import ngram_join, source_divergence


def _largest_batch(documents):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [batch["text"].str.len().sum()]})

    return documents.select("text").mapInPandas(sizes, "size long").groupBy().max("size").first()[0]


@pytest.mark.parametrize("operator", [source_divergence.compare_sources, ngram_join.similar_documents])
def test_texts_reach_python_in_small_batches(spark, operator):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.unset(name)
    try:
        operator(spark.createDataFrame([(1, "a b", "en", "web")], "doc_id long, text string, lang string, source string"))
        documents = spark.range(0, 3000, 1, 1).selectExpr("repeat(string(id % 10), 10000) AS text")
        assert _largest_batch(documents) < 8_000_000
        spark.conf.set(name, "1m")
        operator(spark.createDataFrame([(1, "a b", "en", "web")], "doc_id long, text string, lang string, source string"))
        assert spark.conf.get(name) == "1m"
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
