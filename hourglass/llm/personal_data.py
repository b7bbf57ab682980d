"""Personal data in texts: identifiers by pattern, and terms that give an identifier away.

A term gives away a protected identifier when seeing the term says nearly as
much as the identifier itself.  With counts over all documents, that share is
the pair's pointwise mutual information divided by the identifier's own
information content: 1 if the term never stands without it, 0 if they are
independent.  Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.storage import saved

#: Expressions of each kind, in the order in which kinds are listed.  Possessive
#: repetition and the conditions on the first character change no match; they
#: keep the search linear, without recursion, on very long runs.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this expression holds nothing of the kind.
_HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
_UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_APART = r"[\s\p{Punct}]+"
_SPAN = "struct<kind:string,start:bigint,end:bigint>"


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _located(text: Column, pattern: str | Column) -> Column:
    """All matches, leftmost first, as an array of ``value``, ``start`` and ``end`` in code points.

    The text between matches and the matches themselves take turns, so their
    summed lengths give every place.
    """
    values, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, F.lit(pattern), -1)
    start = F.lit(0).cast("long")
    empty = F.array().cast("array<struct<value:string,start:bigint,end:bigint>>")

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["before"])
        end = begin + F.length(pair["value"])
        one = F.struct(pair["value"].alias("value"), begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    # One more text than matches: the last, behind all of them, is left out.
    pairs = F.zip_with(values, between, lambda v, b: F.struct(b.alias("before"), v.alias("value")))
    pairs = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    return F.aggregate(pairs, F.struct(start.alias("at"), empty.alias("found")), add, lambda s: s["found"])


def _of_kind(text: Column, kind: str, around: int) -> Column:
    """Identifiers of one kind, or null where a quick look rules them out."""

    def described(match: Column) -> Column:
        left = F.greatest(match["start"] - around, F.lit(0))
        return F.struct(
            match["start"].alias("start"),
            F.lit(list(KINDS).index(kind)).alias("order"),
            match["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.lower(match["value"]).alias("value"),
            F.substring(text, left.cast("int") + 1, (match["start"] - left).cast("int")).alias("left"),
            F.substring(text, match["end"].cast("int") + 1, F.lit(around)).alias("right"),
        )

    there = F.contains(text, F.lit(_HINTS[kind])) if _HINTS[kind] else text.rlike("[0-9][ -]?[0-9]")
    valid = F.filter(_located(text, KINDS[kind]), lambda match: _valid(kind, match["value"]))
    return F.when(there, F.transform(valid, described))


def identifiers(text: Column, around: int) -> Column:
    """Identifiers of all kinds with the ``around`` characters on each side, by place and then kind."""
    kinds = F.array(*(_of_kind(text, kind, around) for kind in KINDS))
    return F.array_sort(F.flatten(F.filter(kinds, lambda found: found.isNotNull())))


def _replaced(text: Column, spans: Column, label: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``label`` of the place reached and the span instead of each span; of overlapping ones the first to start comes first."""

    def step(state: Column, span: Column) -> Column:
        at = state["at"]
        kept = F.substring(text, at.cast("int") + 1, F.greatest(span["start"] - at, F.lit(0)).cast("int"))
        return F.struct(F.greatest(at, span["end"]).alias("at"), F.concat(state["out"], kept, label(at, span)).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"].cast("int") + 1, F.length(text))))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces for the spans, so that all other places stay."""
    return _replaced(text, spans, lambda at, span: F.repeat(F.lit(" "), F.greatest(span["end"] - F.greatest(at, span["start"]), F.lit(0)).cast("int")))


def revealing_terms(found: DataFrame, documents: DataFrame, share: float, contexts: int) -> DataFrame:
    """Every place of the terms that give away an identifier of the same document, as ``key`` and an array ``places``.

    A pair counts once documents hold the term and the identifier in
    ``contexts`` different surroundings at least, so copies of one text prove
    nothing.
    """
    near = found.select("key", F.explode("identifiers").alias("i"))
    held = near.groupBy("key", F.col("i.value").alias("value")).agg(F.min(F.xxhash64("i.left", "i.right")).alias("context"))
    values = held.groupBy("value", "context").agg(F.count("*").alias("n")).groupBy("value").agg(F.sum("n").alias("with_value"), F.count("*").alias("contexts"))
    # An identifier with fewer surroundings has no term with enough of them.
    values = values.where(F.col("contexts") >= contexts).drop("contexts")
    held = held.join(values, "value")
    by_key = held.groupBy("key").agg(F.collect_list(F.struct("value", "context")).alias("values"))
    texts = found.select("key", "rest").join(by_key, "key").dropDuplicates(["key"])
    terms = texts.select("values", F.explode(F.array_distinct(F.split(F.lower("rest"), _APART))).alias("term")).where("term != ''")
    seen = terms.select("term", F.explode("values").alias("v")).groupBy("v.value", "term", "v.context").agg(F.count("*").alias("documents"))
    pairs = seen.groupBy("value", "term").agg(F.sum("documents").alias("together"), F.count("*").alias("contexts")).where(F.col("contexts") >= contexts)
    words = documents.select(F.explode(F.array_distinct(F.split(F.lower("text"), _APART))).alias("term"))
    with_term = words.groupBy("term").agg(F.count("*").alias("with_term"))
    total = documents.agg(F.count("*").alias("total"))
    counted = pairs.join(values, "value").join(with_term, "term").join(F.broadcast(total))
    information = F.log(F.col("total") / F.col("with_value"))
    mutual = F.log(F.least("together", "with_term", "with_value") * F.col("total") / (F.col("with_value") * F.col("with_term")))
    strong = counted.where(mutual / information >= share).groupBy("value").agg(F.collect_list("term").alias("terms"))
    told = held.join(strong, "value").groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    # Terms are looked up as the text spells them; they hold nothing that has a meaning in an expression.
    spelt = F.filter(F.array_distinct(F.split("rest", _APART)), lambda word: (word != "") & F.array_contains("terms", F.lower(word)))
    pattern = F.concat(F.lit(r"(?<![^\s\p{Punct}])(?:"), F.array_join("spelt", "|"), F.lit(r")(?![^\s\p{Punct}])"))
    marked = found.select("key", "rest").join(told, "key").dropDuplicates(["key"]).withColumn("spelt", spelt).where(F.size("spelt") > 0)
    return marked.select("key", _located(F.col("rest"), pattern).alias("places"))


def find_personal_data(
    df: DataFrame, share: float = 0.8, contexts: int = 3, around: int = 60, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each row's id with ``spans`` (kind, start, end) by place, and ``key``, a hash of id and text.

    Kinds are those of ``KINDS``, and ``term`` for words anywhere in a document
    whose share of the information of one of its identifiers is at least
    ``share``.  Surroundings of identifiers are told apart by ``around``
    characters on each side.  Places are code points, end exclusive.  Every input row gives one
    row; null texts are empty, and rows equal in id and text have equal spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    documents = df.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(F.col(id_column), text).alias("key"))
    found = documents.withColumn("identifiers", identifiers(F.col("text"), around))
    # Terms are looked for in what identifiers leave of a text.
    rest = F.when(F.size("identifiers") > 0, _blanked(F.col("text"), F.col("identifiers")))
    found = saved(found.select("id", "key", "identifiers", rest.alias("rest")), "identifiers")
    terms = revealing_terms(found, documents, share, contexts)
    others = terms.select("key", F.transform("places", lambda p: F.struct(p["start"].alias("start"), F.lit(len(KINDS)).alias("order"), p["end"].alias("end"), F.lit("term").alias("kind"))).alias("terms"))
    own = F.transform("identifiers", lambda i: F.struct(i["start"].alias("start"), i["order"].alias("order"), i["end"].alias("end"), i["kind"].alias("kind")))
    every = F.array_sort(F.concat(own, F.coalesce("terms", F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>"))))
    spans = F.transform(every, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(others, "key", "left").select(F.col("id").alias(id_column), "key", spans.alias("spans"))


def sanitize(text: Column, spans: Column) -> Column:
    """``text`` with identifiers generalised to their kind, as in ``[EMAIL]``, and revealing terms removed.

    Of overlapping spans the first to start decides; the rest of a longer one is
    taken away with it.
    """

    def label(at: Column, span: Column) -> Column:
        return F.when((span["start"] >= at) & (span["kind"] != "term"), F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")

    return F.when(F.size(spans) > 0, _replaced(text, spans, label)).otherwise(text)


def sanitize_documents(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Every row of ``df``, its text sanitized; null texts stay null and all columns keep their names and order."""
    edits = find_personal_data(df, id_column=id_column, text_column=text_column, **options).where(F.size("spans") > 0)
    edits = edits.select(F.col("key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"])
    key = F.xxhash64(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))
    joined = df.withColumn("_key", key).join(edits, "_key", "left")
    clean = F.when(F.col("_spans").isNull(), F.col(text_column)).otherwise(sanitize(F.col(text_column), F.col("_spans")))
    return joined.select(*(clean.alias(c) if c == text_column else F.col(c) for c in df.columns))
