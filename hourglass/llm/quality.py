"""Document quality from how well good and bad examples help to compress a text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hourglass.session import limit_batches

LEVEL = 3
#: Texts are compressed in blocks of this many bytes: in longer ones the text's own past would hide the dictionary.
BLOCK = 2048


class Model(NamedTuple):
    """Two dictionaries and the logistic weights that turn compressed sizes into the chance of label 1."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def sizes(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """Inputs of the logistic curve: the normalised size difference, how far the text compresses at all, and 1.

    The first says how much smaller the good examples make the text than the bad
    ones, as a share of both sizes.  The second tells texts that repeat
    themselves, for which no dictionary makes a difference.  Empty texts have 0.
    """
    blocks = _blocks(text)
    with_good, with_bad = (sum(len(c.compress(b)) for b in blocks) for c in (good, bad))
    both = with_bad + with_good
    return ((with_bad - with_good) / max(1, both), float(np.log(both / 2 / sum(map(len, blocks)))) if both else 0.0, 1.0)


def fit(texts: list[str], labels: list[int], dictionary_bytes: int = 64 << 10) -> Model:
    """Build the dictionaries from every other row and fit the curve on the rest.

    The curve is a logistic regression with a small ridge, so it stays finite
    when the classes do not overlap.  Where either label occurs less than twice,
    nothing can be learned from texts: every score is the smoothed share of label 1.
    """
    rows = {label: [t for t, own in zip(texts, labels, strict=True) if own == label] for label in (0, 1)}
    if min(map(len, rows.values())) < 2:
        return Model(b" " * 8, b" " * 8, (0.0, 0.0, float(np.log((len(rows[1]) + 1) / (len(rows[0]) + 1)))))
    good, bad = (_dictionary(rows[label][::2], dictionary_bytes) for label in (1, 0))
    compressors = _compressor(good), _compressor(bad)
    held = [(sizes(t, *compressors), label) for label in (0, 1) for t in rows[label][1::2]]
    inputs, y = np.array([x for x, _ in held]), np.array([label for _, label in held])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slopes = inputs.T @ (chance - y) + 1e-3 * weights
        curvature = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(curvature, slopes), -50, 50)
    return Model(good, bad, tuple(weights.tolist()))


def _dictionary(texts: list[str], size: int) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train one."""
    samples = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:].rjust(8, b" ")


def train(
    documents: DataFrame, labels: DataFrame, rows_per_label: int = 3000, longest: int = 20_000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> Model:
    """Fit a model on a bounded sample of the labelled documents.

    ``rows_per_label`` rows of each label, picked by a hash of the id, and of
    these the texts of up to ``longest`` characters go to the driver.  Rows with
    null ids, texts or labels teach nothing.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    picked = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(rows_per_label) for label in (0, 1)]
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.length("text") <= longest)
    rows = texts.join(F.broadcast(picked[0].union(picked[1])), "id").select("id", "text", "label").toPandas()
    rows = rows.sort_values(["id", "text"], kind="stable")
    return fit(rows["text"].tolist(), rows["label"].tolist())


def score(df: DataFrame, model: Model, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Every row of ``df`` with a score from 0 to 1, higher where label 1 is likelier.

    Whole texts are compressed.  Null and empty texts get the score of no
    difference.  All columns are kept, but one named like the score is replaced.
    """
    limit_batches(df.sparkSession)
    kept = df.drop(score_column)
    schema = StructType([*kept.schema.fields, StructField(score_column, DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressor(model.good), _compressor(model.bad)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_column)).to_pylist()
            inputs = np.array([sizes(t, *compressors) for t in texts], float).reshape(-1, len(model.weights))
            chance = 1 / (1 + np.exp(-inputs @ model.weights))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance, pa.float64())], names=[*batch.schema.names, score_column])

    return kept.mapInArrow(scored, schema)
