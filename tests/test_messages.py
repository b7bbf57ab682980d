from datetime import datetime, timezone

from hourglass.operators import messages as msg
from hourglass.schemas import ENVELOPE

T0 = datetime(2025, 3, 3, 12, 0, tzinfo=timezone.utc)


def _env(spark, rows):
    return spark.createDataFrame([("t", p, o, T0, k, v) for p, o, k, v in rows], ENVELOPE)


def test_duplicates_retries_and_redeliveries(spark):
    rows = [
        (0, 1, b"A", b"x"), (0, 1, b"A", b"x"),      # re-delivered copy: same offset
        (0, 2, b"A", b"y"), (0, 3, b"A", b"y"),      # producer retry: new offset
        (1, 1, None, b"z"), (1, 2, None, b"z"),      # null key is a group of its own
        (1, 3, b"", b"z"),                           # empty key differs from null key
        (1, 4, b"B", b""), (1, 5, b"B", b""),        # empty payloads are ignored
        (1, 6, b"B", None), (1, 7, b"B", None),
        (2, 1, b"C", b"once"),
    ]
    got = {(r.key, r.value): (r.copies, r.distinct_offsets) for r in msg.duplicate_payloads(_env(spark, rows)).collect()}
    assert got == {("A", "x"): (2, 1), ("A", "y"): (2, 2), (None, "z"): (2, 2)}


def test_offsets_and_first_messages(spark):
    rows = [(0, 5, b"k", b"v"), (0, 5, b"k", b"v"), (0, 9, b"k", b"w"), (1, 0, None, None)]
    env = _env(spark, rows)
    ends = {r.partition: (r.end_offset, r.message_count) for r in msg.topic_end_offsets(env).collect()}
    assert ends == {0: (10, 2), 1: (1, 1)}
    first = [(r.partition, r.offset, r.key, r.value) for r in msg.first_messages(env, 5).collect()]
    assert first == [(0, 5, "k", "v"), (0, 5, "k", "v"), (0, 9, "k", "w"), (1, 0, None, None)]
