"""Source comparison against a plain version of the same arithmetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from hourglass.llm import source_divergence


def _plain(rows, least, k):
    """Every rank from unlimited whole numbers, without bands."""
    held, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        held[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = []
    for lang in {lang for lang, _ in held}:
        kept = [t for t, n in seen[lang].items() if n >= least]
        groups = {source: counts for (of, source), counts in held.items() if of == lang}
        total = sum(groups.values(), Counter())

        def share(counts, term, kept=kept):
            return 1 + 10**9 * (counts[term] + 5) // (sum(counts[t] for t in kept) + 5 * len(kept))

        for source, own in groups.items():
            pairs = [(-sum(abs(share(own, t) - share(other, t)) for t in kept), item) for item, other in groups.items() if item != source]
            marks = [(share(total, t) - share(own, t), t) for t in kept if own[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(m for m in marks if m[0] < 0)[:k])):
                out += [(lang, source, part, item, -value, rank + 1) for rank, (value, item) in enumerate(found)]
    return sorted(out)


def test_comparison_equals_the_plain_version(spark):
    draw = random.Random(12)
    words = [f"{a}{b}" for a in ("Wort", "élan", "abc", "zz", "\U0001f600", "￮") for b in ("a", "b", "É", "x", "yy")]
    rows = []
    for i in range(300):
        lang, source = draw.choice(["en", "en", "de", None]), draw.choice(["web", "Web", "news", "", None, "books"])
        own = draw.sample(words, 12) if source else words
        rows.append((i, " ".join(draw.choices(own, k=draw.randint(0, 40))) + "7 don't", lang, source))
    rows += [rows[3]] * 3 + [(900, None, "xx", "a"), (901, "", "xx", "b"), (902, "1 2 3", "yy", "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as term", "2 as total")
    got = source_divergence.compare_sources(documents.repartition(5), least_documents=20, k=4)
    assert sorted(tuple(r) for r in got.collect()) == _plain(rows, 20, 4)


def test_an_empty_table_has_no_sources(spark):
    documents = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.compare_sources(documents).collect() == []


def test_shares_are_exact_for_large_counts():
    counts = [0, 1, 10**14, 7 * 10**14]
    total, terms = 9 * 10**14 + 7, 123_457
    assert source_divergence.shares(np.array(counts), total, terms).tolist() == [1 + 10**9 * (c + 5) // (total + 5 * terms) for c in counts]


def test_bands_keep_what_few_others_dominate():
    draw = np.random.default_rng(3)
    count, total = draw.integers(0, 40, 3000), draw.integers(0, 40, 3000)
    spelling = draw.permutation(3000)
    over = (count >= count[:, None]) & (total <= total[:, None]) & (spelling < spelling[:, None])
    assert sorted(source_divergence.dominated_by_few(count, total, spelling, 5)) == np.flatnonzero(over.sum(1) < 5).tolist()
