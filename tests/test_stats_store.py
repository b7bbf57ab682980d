"""A stream, backfills and compactions on one table, against one aggregate over the messages that count."""

import math

import pytest
from pyspark.sql import functions as F

from hourglass.operators import readings as rd
from hourglass.operators import stats
from hourglass.session import scratch_dir
from hourglass.sources import tables
from hourglass.streaming.stats_store import StatsStore, in_ranges, offset_ranges
from tests.conftest import data_dir
from tests.helpers import envelope, reading

KEY = ["window_start", "sensor_id", "sensor_type", "location"]


def _rows(df):
    return {tuple(r[:4]): tuple(r[4:]) for r in df.select(*KEY, "reading_count", "avg_value", "min_value", "max_value", "stddev_value").collect()}


def _same(got, messages):
    got, want = _rows(got), _rows(stats.hourly_stats(rd.series_readings(messages)))
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == b or (a is not None and b is not None and (math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or a != a and b != b)), (key, got[key], values)


@pytest.fixture
def store(spark):
    return StatsStore(spark, scratch_dir(spark, "store-test"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_and_backfill_count_each_message_once(spark, store, folder):
    messages = tables.sensor_messages(spark, data_dir(folder))

    def until(day):
        return F.col("timestamp") < F.lit(f"2025-03-{day}T00:00:00Z").cast("timestamp")

    store.load_batch(messages.where(until("10")), 0)
    _same(store.read(), messages.where(until("10")))
    store.backfill(messages, until("17"))
    _same(store.read(), messages.where(until("17")))
    store.load_batch(messages.where(~until("10") & until("14")), 1)  # counted by the backfill
    _same(store.read(), messages.where(until("17")))
    store.load_batch(messages.where(~until("14")), 2)
    _same(store.read(), messages)
    before = sorted(map(str, store.read().collect()))
    store.load_batch(messages.where(~until("14")), 2)  # replayed
    assert sorted(map(str, store.read().collect())) == before


def _reading(hour, value):
    return reading(timestamp=f"2025-03-03T{hour:02d}:00:00Z", value=value)


def test_a_backfill_keeps_what_the_stream_had_counted(spark, store):
    first, second = envelope(spark, [_reading(1, "1.0"), _reading(2, "2.0")], 0), envelope(spark, [_reading(2, "4.0"), _reading(3, "null")], 2)
    store.load_batch(second, 0)
    store.backfill(first.unionByName(second), F.col("offset") < 1)
    _same(store.read(), first.where("offset = 0").unionByName(second))


def test_earlier_states_stay_readable(spark, store):
    parts = [envelope(spark, [_reading(h, f"{i}.5") for h in (1, 2, i + 3)], 10 * i) for i in range(4)]
    for i in (0, 1):
        store.load_batch(parts[i], i)
    begun = store.read()
    store.compact()
    compacted = _rows(store.read())
    store.compact()
    assert _rows(store.read()) == compacted == _rows(begun)
    store.load_batch(parts[1], 1)  # replayed after the compaction
    for i in (2, 3):
        store.load_batch(parts[i], i)
    loads = {r.batch_id: r.load for r in store.loads().where("kind = 'stream'").collect()}
    assert sorted(loads) == [0, 1, 2, 3]
    told = parts[0]
    for i, name in sorted(loads.items()):
        told = told.unionByName(parts[i]) if i else told
        _same(store.read(name), told)
    _same(store.read(), told)


def test_a_late_reading_rewrites_nothing(spark, store):
    first = envelope(spark, [reading(sensor_id=f"S{i}", timestamp="2025-03-03T01:00:00Z", value="1.0") for i in range(50)], 0)
    late = envelope(spark, [_reading(1, "3.0")], 50)
    store.load_batch(first, 0)
    store.load_batch(late, 1)
    stored = spark.read.parquet(f"{store.root}/moments").groupBy("load").count()
    assert sorted(r["count"] for r in stored.collect()) == [1, 50]
    _same(store.read(), first.unionByName(late))


def test_a_failed_load_leaves_no_trace(spark, store, monkeypatch):
    store.load_batch(envelope(spark, [_reading(1, "1.0")], 0), 0)
    before = _rows(store.read())
    monkeypatch.setattr(store, "_finish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.load_batch(envelope(spark, [_reading(1, "9.0")], 1), 1)
    monkeypatch.undo()
    assert _rows(store.read()) == before
    store.load_batch(envelope(spark, [_reading(1, "9.0")], 1), 1)
    assert [v[0] for v in _rows(store.read()).values()] == [2]


def test_ranges_hold_exactly_the_offsets_present(spark):
    offsets = [0, 1, 2, 5, 6, 65_535, 65_536, 65_537, 200_000, 200_000]
    held = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint")
    ranges = offset_ranges(held)
    assert sorted((r.first_offset, r.last_offset) for r in ranges.collect()) == [(0, 2), (5, 6), (65_535, 65_535), (65_536, 65_537), (200_000, 200_000)]
    every = spark.range(200_010).selectExpr("'t' as topic", "0 as partition", "id as offset")
    assert [r.offset for r in in_ranges(every, ranges, inside=True).orderBy("offset").collect()] == sorted(set(offsets))
    assert in_ranges(every, ranges, inside=False).count() == 200_010 - len(set(offsets))
