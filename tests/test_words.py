from collections import Counter

from hourglass.operators import words as wd
from hourglass.plans import words as jobs

# Lines made up for these tests: words that recur in other case, with punctuation, and once each.
LINES = ["one fish two fish", "Red FISH, blue fish", "one", "a b a-b a", "Two two, TWO"]
# Counted by hand.
COUNTED = {"fish": 3, "two": 3, "one": 2, "a": 2, "fish,": 1, "red": 1, "blue": 1, "b": 1, "a-b": 1, "two,": 1}


def _lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id long, value string")


def _counts(spark, texts):
    return {r.word: r["count"] for r in wd.word_counts(_lines(spark, texts)).collect()}


def test_whitespace_and_case(spark):
    got = _counts(spark, ["  Ab\tab  AB, ", "", None, "a\x0bb c", "x\r\ny\fz"])
    assert got == {"ab": 2, "ab,": 1, "a": 1, "b c": 1, "x": 1, "y": 1, "z": 1}


def test_counts_by_hand(spark):
    assert _counts(spark, LINES) == COUNTED


def test_brute_force_matches(spark):
    import re

    texts = LINES + ["ΣΟΦΟΣ ΟΔΟΣ Straße", "café CAFÉ 한국어 한국어", "\t  lead  trail\t"]
    want = Counter(t for line in texts for t in re.split(r"[ \t\n\x0b\f\r]+", line.lower()) if t)
    assert _counts(spark, texts) == dict(want)


def test_totals_empty_and_ranking(spark):
    empty = wd.word_totals(wd.word_counts(_lines(spark, [None, ""]))).first()
    assert (empty.total_words, empty.distinct_words) == (0, 0)
    counts = wd.word_counts(_lines(spark, LINES))
    ranked = [tuple(r) for r in wd.word_ranking(counts).orderBy("rank").collect()]
    local = sorted(_counts(spark, LINES).items(), key=lambda kv: (-kv[1], kv[0]))
    assert ranked == [(i + 1, w, c) for i, (w, c) in enumerate(local)]
    assert [tuple(r) for r in wd.top_words(counts, 3).collect()] == local[:3]


def test_tokenize_positions(spark):
    got = [tuple(r) for r in wd.tokenize(_lines(spark, ["  A b\tC ", None, "   "])).collect()]
    assert got == [(0, 0, "a"), (0, 1, "b"), (0, 2, "c")]


def test_word_counts_match_sql_at_scale(spark, sf01, duck):
    got = {r.word: r["count"] for r in jobs.word_count_job(spark, sf01).collect()}
    sql = r"""SELECT w, count(*) FROM (SELECT unnest(regexp_split_to_array(lower(value), '[ \t\n\x0B\f\r]+')) AS w
              FROM text_lines) WHERE w <> '' GROUP BY w"""
    want = dict(duck.execute(sql).fetchall())
    assert got == want
    est = jobs.approx_distinct_words(spark, sf01).first()[0]
    assert abs(est - len(want)) <= 0.05 * len(want)
