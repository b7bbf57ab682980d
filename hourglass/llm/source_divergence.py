"""How the sources of each language differ in their words: distances between sources, and each source's own terms.

A term's surplus in a source grows with its count there and falls with its count
in the language.  So a term that ``k`` others surpass in both counts, and precede
in spelling, is never among the source's first ``k``, whatever the totals turn out
to be.  Each partition keeps only the terms that fewer than ``k`` others dominate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.storage import saved
from hourglass.session import limit_batches

#: Shares are whole numbers of this fraction of all occurrences; each kept term counts as seen so often more.
PARTS, SMOOTHING = 10**9, 5
#: Distinct terms of a task's groups that are counted together before they move on.
HELD = 250_000
#: Rows of all groups that are gathered before they are compared with the bands.
GATHERED = 100_000
#: Terms compared with the band at once.
CHUNK = 1024
#: Lower-cases A-Z and turns every ASCII character that is no letter into a space; other characters are part of terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTED = "lang string, source string, term string, count long, documents long"
_BAND = "lang string, source string, term string, count long, total long"


def _texts(df: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    return df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))


def term_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of each term per group, and the documents that hold it; counted within tasks before rows move."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pd.DataFrame]:
            while counts:  # what has moved on is no longer held
                (lang, source), (n, docs) = counts.popitem()
                if n:
                    yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in n], "count": list(n.values()), "documents": [docs[t] for t in n]})

        for batch in batches:
            for group, text in zip(zip(batch["lang"], batch["source"], strict=True), batch["text"], strict=True):
                n, docs = counts.setdefault(group, (Counter(), Counter()))
                terms = text.encode("utf-8", "replace").translate(_FOLD).split()
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in counts.values()) >= HELD:
                yield from rows()
        yield from rows()

    counts = texts.mapInPandas(counted, _COUNTED)
    return counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``1 + floor(PARTS * (count + SMOOTHING) / (total + SMOOTHING * terms))``, exact beyond what the product of both would allow."""
    divisor = max(1, total + SMOOTHING * terms)
    whole, rest = np.divmod(np.asarray(counts, np.int64) + SMOOTHING, divisor)
    for _ in range(3):  # three decimal digits at a time, as in long division
        digits, rest = np.divmod(rest * 1000, divisor)
        whole = whole * 1000 + digits
    return whole + 1


def dominated_by_few(count: np.ndarray, total: np.ndarray, spelling: np.ndarray, k: int) -> np.ndarray:
    """Places of terms dominated by fewer than ``k`` others: those with no lower count, no higher total and an earlier spelling.

    A dominating term stands earlier in this order, and if ``k`` terms dominate
    one, ``k`` of them are in the band themselves.  So only the band is compared.
    """
    order = np.lexsort((spelling, total, -count))
    band = order[:0]
    for at in range(0, len(order), CHUNK):
        rows = order[at : at + CHUNK]
        known = np.concatenate([band, rows])
        over = (count[known] >= count[rows, None]) & (total[known] <= total[rows, None]) & (spelling[known] < spelling[rows, None])
        band = np.concatenate([band, rows[over.sum(1) < k]])
    return band


def _bands(k: int):
    """Reduces rows to the band of each group; memory holds the bands and ``GATHERED`` rows."""

    def bands(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in pd.concat(held).groupby(["lang", "source"], sort=False):
            spelling = np.unique(rows["term"].to_numpy(object), return_inverse=True)[1]
            yield rows.iloc[dominated_by_few(rows["count"].to_numpy(), rows["total"].to_numpy(), spelling, k)]

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= GATHERED:
                held, size = list(bands(held)), 0
        if held:
            yield from bands(held)

    return reduced


def _distances(kept: DataFrame, groups: dict[str, dict[str, int]], terms: dict[str, int]) -> DataFrame:
    """Summed differences of shares for every two sources of a language, over the terms of each task and then over all."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {lang: np.zeros((len(own), len(own)), np.int64) for lang, own in groups.items()}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                own = groups[lang]
                column = {source: i for i, source in enumerate(own)}
                counts = np.zeros((len(rows), len(own)), np.int64)
                term = np.repeat(np.arange(len(rows)), rows["sources"].str.len())
                counts[term, [column[s] for s in np.concatenate(rows["sources"].to_list())]] = np.concatenate(rows["counts"].to_list())
                share = np.stack([shares(counts[:, i], n, terms[lang]) for i, n in enumerate(own.values())])
                for i in range(len(own)):
                    totals[lang][i] += np.abs(share - share[i]).sum(1)
        for lang, own in groups.items():
            names = np.array(list(own), object)
            for i, source in enumerate(names):
                yield pd.DataFrame({"lang": lang, "source": source, "item": names, "value": totals[lang][i]})

    found = kept.select("lang", F.col("counts.source").alias("sources"), F.col("counts.count").alias("counts")).mapInPandas(summed, "lang string, source string, item string, value long").where("source != item")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _ranked(rows: DataFrame) -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))


def compare_sources(df: DataFrame, least_documents: int = 30, k: int = 50, lang_column: str = "lang", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Distances between sources and the terms that mark each source, as ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of letters and of characters beyond ASCII, A-Z lower-cased;
    those in at least ``least_documents`` documents of a language count there.
    A term's share is smoothed and a whole number.  Rows of part ``pair`` give,
    for every other source of the same language, the summed difference of shares.
    Rows of part ``term`` give the ``k`` terms whose share in the source exceeds
    that in the language most.  Ranks start at 1; equal values follow the order
    of UTF-8.

    Null texts, languages and sources count as empty.  Repeated rows count each
    time.  A group without terms still has its pairs, of value 0 if the whole
    language has none.  An empty table gives no rows.

    The result has a row for every two sources of a language, so their names and
    totals, which tasks are sent, are fewer than its rows.
    """
    limit_batches(df.sparkSession)
    texts = _texts(df, lang_column, source_column, text_column)
    by_term = term_counts(texts).groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("counts"))
    kept = saved(by_term.where(F.col("documents") >= least_documents).drop("documents"), "kept-terms")
    single = kept.select("lang", "term", "total", F.inline("counts"))

    occurring = texts.select("lang", "source").distinct()
    sizes = occurring.join(single.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left").fillna(0, "n")
    groups: dict[str, dict[str, int]] = {}
    for lang, source, n in sizes.orderBy("lang", "source").collect():
        groups.setdefault(lang, {})[source] = n
    terms = {lang: 0 for lang in groups} | dict(kept.groupBy("lang").count().collect())

    # Every task with terms adds to each pair; the added zeros name the pairs of languages without any.
    pairs = _distances(kept, groups, terms)
    zeros = occurring.join(occurring.withColumnRenamed("source", "item"), "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    pairs = pairs.unionByName(zeros).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    reduced = _bands(k)
    bands = single.select("lang", "source", "term", "count", "total").mapInPandas(reduced, _BAND)

    def surplus(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in reduced(batches):  # one group each
            lang, source = rows["lang"].iloc[0], rows["source"].iloc[0]
            own = shares(rows["count"].to_numpy(), groups[lang][source], terms[lang])
            value = own - shares(rows["total"].to_numpy(), sum(groups[lang].values()), terms[lang])
            yield rows.assign(item=rows["term"], value=value).loc[value > 0, ["lang", "source", "item", "value"]]

    marking = bands.repartition("lang", "source").mapInPandas(surplus, "lang string, source string, item string, value long")
    marking = marking.withColumn("rank", _ranked(marking)).where(F.col("rank") <= k)
    parts = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in (("pair", pairs.withColumn("rank", _ranked(pairs))), ("term", marking))]
    return parts[0].unionByName(parts[1])
