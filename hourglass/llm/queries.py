"""The corpus operators applied to whole tables in a folder of Parquet files.

Each function takes the session and the folder.  Vocabulary files are read from
the folder that the environment variable ``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import chat, decontaminate, licenses, ngram_join, ngram_model, packing, personal_data, quality, repeats, source_divergence, token_counts, vector_codes, vector_search
from hourglass.llm.storage import saved

#: Documents that score at least this much are predicted to be good.
GOOD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, by links."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def held_out(id_column: str = "doc_id") -> Column:
    """The fifth of all documents whose labels teach no model."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.Model:
    """The quality model as learned from all labels but the held-out ones."""
    return quality.train(documents, labels.where(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether its label was held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(documents, quality_model(documents, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back, to show that nothing was lost and what the loss covers."""
    return chat.chat_digests(chat.format_chats(conversations))


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector."""
    return vector_search.top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited or not."""
    return decontaminate.find_test_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document, with the surest notice's score."""
    scanned = licenses.scan_licenses(_table(spark, folder, "documents"))
    base, found = F.col("places.label"), F.col("detections.label")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, found)), ",").alias("labels"),
        F.coalesce(F.greatest(F.array_max("detections.score"), F.when(F.size("places") > 0, 0.5)), F.lit(0.0)).alias("score"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a word-pair model of all others."""
    return ngram_model.score_texts(_table(spark, folder, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of identifiers by kind, their digest, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(_count, personal_data.KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the fifty terms that mark each source most."""
    return source_divergence.compare_sources(_table(spark, folder, "documents"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as eight entry numbers of four bits, with what that loses for the vector and for its label."""
    vectors = _table(spark, folder, "embeddings")
    coded, codebooks = vector_codes.encode_vectors(vectors)
    digest = F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))), 256)
    labelled = saved(coded.join(vectors.select("vec_id", "label"), "vec_id"), "coded-vectors")
    lost = labelled.groupBy("label").agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code")
    joined = labelled.join(lost.withColumnRenamed("label", "of"), F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", code, "error", "label_error", digest.alias("codebooks_sha256"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when strings of 100 bytes that stand earlier are taken out."""
    left = repeats.remove_repeats(_table(spark, folder, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
