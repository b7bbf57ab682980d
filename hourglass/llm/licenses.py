"""Licence notices in texts: exact phrases, and ordered signature rules that name the licence and its version."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from hourglass.llm.wordhash import ALPHANUMERIC, chunks, word_counts

#: Phrases that are always reported, as words, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_V = r"(?:,? ?(?:version|v\.?|-) ?)?"
#: Comment signs that may open a line of a wrapped notice, and what a space in an expression stands for.
_SIGNS = ("*", "#", "//", ";")
_SPACE = r"(?:\s+(?:(?:\*|#|//|;)\s+)?)"


#: Stands in names that are clear without the word only where a notice surrounds them.
_MAYBE = "(?: licen[sc]e)?"


def _gnu(name: str, version: str) -> str:
    """A GNU licence with its version behind it, as in the standard header too, or before it."""
    name = f"gnu {name} licen[sc]e"
    return rf"(?:{name}(?:,? as published by the free software foundation)?(?:[,;:]? either)?{_V} ?{version}|version {version} of the {name})"


#: SPDX identifier, a string that every notice of the licence contains, and its name as an expression over lower-case text.
LICENSES = [
    ("MIT", "licen", r"(?:mit|expat) licen[sc]e"),
    ("MIT-0", "mit no attribution", r"mit no attribution(?: licen[sc]e)?"),
    ("Apache-1.1", "apache", rf"apache(?: software)?(?: licen[sc]e)?{_V} ?1\.1"),
    ("Apache-2.0", "apache", rf"apache(?: software)?(?: licen[sc]e)?{_V} ?2(?:\.0)?"),
    ("GPL-1.0", "general public", _gnu(r"general public", r"1(?:\.0)?")),
    ("GPL-2.0", "general public", _gnu(r"general public", r"2(?:\.0)?")),
    ("GPL-3.0", "general public", _gnu(r"general public", r"3(?:\.0)?")),
    ("LGPL-2.0", "general public", _gnu(r"(?:library|lesser) general public", r"2(?:\.0)?")),
    ("LGPL-2.1", "general public", _gnu(r"lesser general public", r"2\.1")),
    ("LGPL-3.0", "general public", _gnu(r"lesser general public", r"3(?:\.0)?")),
    ("AGPL-3.0", "affero", _gnu(r"affero general public", r"3(?:\.0)?")),
    ("GFDL-1.2", "free documentation", _gnu(r"free documentation", r"1\.2")),
    ("GFDL-1.3", "free documentation", _gnu(r"free documentation", r"1\.3")),
    ("BSD-1-Clause", "bsd", r"(?:bsd 1-clause|1-clause bsd)(?: licen[sc]e)?"),
    ("BSD-2-Clause", "bsd", r"(?:bsd 2-clause|(?:2-clause|simplified) bsd)(?: licen[sc]e)?"),
    ("BSD-3-Clause", "bsd", r"(?:bsd 3-clause|(?:3-clause|new|modified|revised) bsd)(?: licen[sc]e)?"),
    ("BSD-4-Clause", "bsd", r"(?:bsd 4-clause|(?:4-clause|original) bsd)(?: licen[sc]e)?"),
    ("0BSD", "bsd", r"(?:zero-clause bsd|bsd zero clause)(?: licen[sc]e)?"),
    ("MPL-1.1", "mozilla", rf"mozilla public licen[sc]e{_V} ?1\.1"),
    ("MPL-2.0", "mozilla", rf"mozilla public licen[sc]e{_V} ?2(?:\.0)?"),
    ("EPL-1.0", "eclipse", rf"eclipse public licen[sc]e{_V} ?1(?:\.0)?"),
    ("EPL-2.0", "eclipse", rf"eclipse public licen[sc]e{_V} ?2(?:\.0)?"),
    ("CDDL-1.0", "common development", rf"common development and distribution licen[sc]e{_V} ?1(?:\.0)?"),
    ("CDDL-1.1", "common development", rf"common development and distribution licen[sc]e{_V} ?1\.1"),
    ("CPL-1.0", "common public", rf"common public licen[sc]e{_V} ?1(?:\.0)?"),
    ("EUPL-1.1", "european union", rf"european union public licen[sc]e{_V} ?1\.1"),
    ("EUPL-1.2", "european union", rf"european union public licen[sc]e{_V} ?1\.2"),
    ("OSL-3.0", "open software", rf"open software licen[sc]e{_V} ?3(?:\.0)?"),
    ("AFL-3.0", "academic free", rf"academic free licen[sc]e{_V} ?3(?:\.0)?"),
    ("Artistic-1.0", "artistic", rf"artistic licen[sc]e{_V} ?1(?:\.0)?"),
    ("Artistic-2.0", "artistic", rf"artistic licen[sc]e{_V} ?2(?:\.0)?"),
    ("BSL-1.0", "boost", rf"boost software licen[sc]e{_V} ?1(?:\.0)?"),
    ("BUSL-1.1", "business source", rf"business source licen[sc]e{_V} ?1\.1"),
    ("ISC", "isc licen", r"isc licen[sc]e"),
    ("Zlib", "zlib", r"zlib(?:/libpng)? licen[sc]e"),
    ("Unlicense", "unlicense", r"(?:the )?unlicense"),
    ("WTFPL", "public license", r"do what the f\S+ you want to public licen[sc]e"),
    ("Ms-PL", "microsoft public", r"microsoft public licen[sc]e"),
    ("Ms-RL", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e"),
    ("OFL-1.1", "open font", rf"sil open font licen[sc]e{_V} ?1\.1"),
    ("PSF-2.0", "python software", r"python software foundation licen[sc]e"),
    ("PostgreSQL", "postgresql", r"postgresql licen[sc]e"),
    ("PHP-3.01", "php", rf"php licen[sc]e{_V} ?3\.01"),
    ("ODbL-1.0", "open database", r"open (?:data commons open )?database licen[sc]e"),
    ("ODC-By-1.0", "open data commons", r"open data commons attribution licen[sc]e"),
    ("CC0-1.0", "cc0", r"cc0(?: ?1\.0)?(?: universal)?"),
]
#: Creative Commons terms; each stands with every version below, in short and in words.
CC_TERMS = {"BY": "attribution", "BY-SA": "attribution-sharealike", "BY-NC": "attribution-noncommercial", "BY-ND": "attribution-noderivs", "BY-NC-SA": "attribution-noncommercial-sharealike", "BY-NC-ND": "attribution-noncommercial-noderivs"}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_MIT = r"permission is hereby granted, free of charge, to any person obtaining a copy"
_BSD = r"redistribution and use in source and binary forms"
_ISC = r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"
_LATER = r"(?s:.){0,3000}?"
#: Licence bodies, which need not name their licence: identifier, a string that each contains, and expression.
BODIES = [
    ("MIT-0", "permission is hereby granted", rf"{_MIT}(?:(?!subject to)(?s:.)){{0,600}}?furnished to do so\."),
    ("MIT", "permission is hereby granted", _MIT),
    ("BSL-1.0", "permission is hereby granted", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy"),
    ("BSD-4-Clause", "redistribution and use", rf"{_BSD}(?={_LATER}all advertising materials mentioning)"),
    ("BSD-3-Clause", "redistribution and use", rf"{_BSD}(?={_LATER}used to endorse or promote)"),
    ("BSD-1-Clause", "redistribution and use", rf"{_BSD}(?={_LATER}source code must retain)(?!{_LATER}redistributions in binary form)"),
    ("BSD-2-Clause", "redistribution and use", _BSD),
    ("ISC", "permission to use, copy", rf"{_ISC}, provided that"),
    ("0BSD", "permission to use, copy", _ISC),
    ("Zlib", "express or implied warranty", r"this software is provided ['\"‘“]?as-is['\"’”]?, without any express or implied warranty"),
    ("Unlicense", "free and unencumbered", r"this is free and unencumbered software released into the public domain"),
]
#: How a notice can stand around a licence's name: the expression, and how sure it makes that the text is under the licence.
FORMS = [
    (r"spdx-license-identifier: ?{id}(?![\w.])", 1.0),
    (r"(?:licen[sc]ed|released|distributed|available|published|provided|made available)(?: \w+)? under (?:the )?(?:terms of )?(?:the )?(?:{name}|{id})(?!\w)(?![\w.]*\d)", 0.95),
    (r"(?:subject to|governed by|covered by|under) (?:the )?(?:terms of )?(?:the )?{name}(?!\w)(?![\w.]*\d)", 0.8),
    (r"(?<!\w)licen[sc]e: ?{name}(?!\w)(?![\w.]*\d)", 0.8),
    # Without a notice around it, a name must say that it is one of a licence: an Apache web server is none.
    (r"(?<!\w){full}(?!\w)(?![\w.]*\d)", 0.6),
]


class Rule(NamedTuple):
    """One signature; rules are tried in order and earlier ones win over what lies within their matches."""

    label: str
    keyword: str
    pattern: re.Pattern
    score: float


@cache
def rules() -> list[Rule]:
    """Licence bodies, then every licence in every form, surest form first."""
    named = [*LICENSES, *((f"CC-{term}-{v}", c, rf"(?:creative commons|cc) (?:{words}|{term.lower()}){_V} ?{re.escape(v)}") for c in ("cc ", "creative commons") for term, words in CC_TERMS.items() for v in CC_VERSIONS)]
    noticed = [(label, keyword, form.replace("{id}", re.escape(label.lower())).replace("{name}", f"(?:{name})").replace("{full}", f"(?:{name.replace(_MAYBE, ' licen[sc]e')})"), score) for form, score in FORMS for label, keyword, name in named]
    bodies = [(*body, 0.9) for body in BODIES]
    return [Rule(label, keyword, re.compile(pattern.replace(" ", _SPACE)), score) for label, keyword, pattern, score in bodies + noticed]


@cache
def _openers() -> frozenset[str]:
    """Keywords and identifiers, one of which every match contains."""
    return frozenset(word for rule in rules() for word in (rule.keyword, rule.label.lower()))


class Detection(NamedTuple):
    label: str
    start: int
    end: int
    score: float


def detect(text: str) -> list[Detection]:
    """Licences named in a text, by place: of overlapping matches the earlier rule's stays unless a later one contains it.

    Only rules whose keyword or identifier occurs are run, however lines are
    wrapped.  Lower-casing keeps places, as it
    changes A-Z alone.
    """
    lowered = _lowered(text)
    joined = " ".join(lowered.split())
    for sign in _SIGNS:
        joined = joined.replace(f" {sign} ", " ")
    present = {word for word in _openers() if word in joined}
    if not present:
        return []
    kept: list[Detection] = []
    for rule in rules():
        if rule.keyword in present or rule.label.lower() in present:
            for match in rule.pattern.finditer(lowered):
                new = Detection(rule.label, *match.span(), rule.score)
                if not any(old.start <= new.start and new.end <= old.end for old in kept):
                    kept = [old for old in kept if not (new.start <= old.start and old.end <= new.end)] + [new]
    return sorted(kept, key=lambda d: (d.start, d.end, d.label))


_ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def _lowered(text: str) -> str:
    return text.lower() if text.isascii() else text.translate(_ASCII_LOWER)


def phrase_places(text: str, phrases: dict[str, str]) -> list[tuple[str, int]]:
    """Label and first word of every place where a phrase's words stand one after another."""
    words = WORD.findall(_lowered(text))
    out = []
    for phrase, label in phrases.items():
        first, *rest = phrase.split()
        at = -1
        for _ in range(words.count(first)):
            at = words.index(first, at + 1)
            if words[at + 1 : at + 1 + len(rest)] == rest:
                out.append((label, at))
    return sorted(out, key=lambda p: (p[1], p[0]))


def scan_licenses(df: DataFrame, phrases: dict[str, str] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id with ``n_words``, ``places`` of the phrases and ``detections`` of the rules.

    ``places`` holds label and first word, ``detections`` label, code points and
    a score.  Every input row gives one row; null texts are empty.  Other
    columns are ignored.  There is no shuffle.
    """
    phrases = PHRASES if phrases is None else phrases
    needed = {max(p.split(), key=len) for p in phrases}

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            counts = [word_counts(held, ALPHANUMERIC) for _, held in chunks(texts)]
            rows = []
            for key, text, count in zip(batch["id"], texts, np.concatenate([np.empty(0, np.int64), *counts]), strict=True):
                lowered = _lowered(text)
                places = phrase_places(lowered, phrases) if any(word in lowered for word in needed) else []
                rows.append((key, count, [{"label": a, "word": b} for a, b in places], [d._asdict() for d in detect(lowered)]))
            yield pd.DataFrame(rows, columns=schema.names)

    rows = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    label = StructField("label", StringType())
    place = StructType([label, StructField("word", LongType())])
    detection = StructType([label, StructField("start", LongType()), StructField("end", LongType()), StructField("score", DoubleType())])
    schema = StructType([rows.schema["id"], StructField("n_words", LongType()), StructField("places", ArrayType(place)), StructField("detections", ArrayType(detection))])
    return rows.mapInPandas(scanned, schema).withColumnRenamed("id", id_column)
