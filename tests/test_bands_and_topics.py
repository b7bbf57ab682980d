"""Proposed bands, republished topics and repaired tables against their stated properties."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hourglass.operators import alerts as al
from hourglass.operators import readings as rd
from hourglass.operators import stats
from hourglass.operators import tables as tbl
from hourglass.plans import alerting, messages, readings, tables
from hourglass.session import scratch_dir
from hourglass.sources import sinks
from hourglass.sources import tables as stored
from tests.conftest import data_dir


def _check_bands(bands, values):
    assert {b.sensor_type for b in bands} == set(values)
    for b in bands:
        own = values[b.sensor_type]
        n = len(own)
        assert b.reading_count == n and b.range_min == min(own) and b.range_max == max(own)
        assert b.normal_min in own and b.normal_max in own
        assert sum(v < b.normal_min for v in own) <= 0.055 * n and sum(v <= b.normal_min for v in own) >= 0.045 * n
        assert sum(v > b.normal_max for v in own) <= 0.055 * n and sum(v >= b.normal_max for v in own) >= 0.045 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_proposed_bands_cut_off_the_tails(spark, folder):
    values = defaultdict(list)
    for r in readings.clean_readings(spark, data_dir(folder)).where("sensor_type is not null and not isnan(value)").collect():
        values[r.sensor_type].append(r.value)
    _check_bands(alerting.propose_type_bands(spark, data_dir(folder)).collect(), values)


def test_bands_of_skewed_and_tied_values(spark):
    values = {"tied": [1.0] * 970 + [2.0] * 30, "skewed": [float(2**i % 1_000_003) for i in range(5000)], "one": [3.0], "few": [1.0, 2.0, 3.0]}
    rows = [(kind, v, unit) for kind, own in values.items() for v, unit in zip(own, ["b", "a"] * len(own), strict=False)]
    clean = spark.createDataFrame(rows, "sensor_type string, value double, unit string").repartition(7)
    known = spark.createDataFrame([("few", 1), ("Tied", 2)], "sensor_type string, normal_min int")
    bands = al.propose_bands(clean, known).collect()
    _check_bands(bands, values)
    assert {b.sensor_type: (b.unit, b.has_band) for b in bands} == {"tied": ("a", False), "skewed": ("a", False), "one": ("b", False), "few": ("b", True)}


def test_clean_readings_stay_the_same_and_account_for_every_message(spark):
    folder = data_dir("odd")
    name, rejects = tbl.run_table_name(spark, "clean"), scratch_dir(spark, "rejects")
    first = readings.clean_readings(spark, folder, name, rejects)
    rows = Counter(map(str, first.collect()))
    again = readings.clean_readings(spark, folder, name)
    assert Counter(map(str, again.collect())) == rows
    rejected = spark.read.parquet(rejects)
    assert rejected.where("reject_reason is null or partition is null or offset is null").count() == 0
    assert again.agg(F.sum("copies")).first()[0] + rejected.count() == stored.sensor_messages(spark, folder).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_republished_topic_has_every_message_at_its_own_offset(spark, folder):
    read = messages.republish_topic(spark, data_dir(folder)).persist()
    source = stored.sensor_messages(spark, data_dir(folder))
    offsets = defaultdict(list)
    for r in read.select("partition", "offset").collect():
        offsets[r.partition].append(r.offset)
    assert set(offsets) == {0, 1, 2} and all(sorted(own) == list(range(len(own))) for own in offsets.values())
    assert read.where("key is not null").groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    assert read.where("timestamp is null").count() == 0
    published = messages.keyed_json_publish(spark, data_dir(folder))
    assert Counter(map(str, read.select("key", "value").collect())) == Counter(map(str, published.collect()))
    counts = [{tuple(r) for r in stats.hourly_stats(rd.series_readings(m)).select("window_start", "sensor_id", "sensor_type", "location", "reading_count").collect()} for m in (read, source)]
    assert counts[0] == counts[1]
    read.unpersist()


def test_publishing_continues_behind_earlier_offsets(spark):
    folder = scratch_dir(spark, "topic-test")
    for n in (40, 25):
        sinks.publish_topic(spark.range(n).select(F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value")).repartition(3), folder, "t")
    held = spark.read.parquet(folder).groupBy("partition").agg(F.count("*").alias("n"), F.min("offset"), F.max("offset") + 1, F.countDistinct("offset"))
    rows = [tuple(r) for r in held.collect()]
    assert sum(r[1] for r in rows) == 65 and all((n, 0, n, n) == r[1:] for r in rows for n in (r[1],))


def test_repair_loses_no_row_and_a_second_one_removes_nothing(spark):
    folder = data_dir("odd")
    base = stored.hourly_stats_base(spark, folder)
    rows = tbl.newest_rows(base).persist()
    everything = Counter(map(str, base.withColumn("sensor_type", F.expr("nullif(sensor_type, '')")).collect()))
    assert Counter(map(str, rows.drop("removed").collect())) == everything
    kept = rows.where("not removed").drop("removed")
    assert kept.count() < base.count() and tbl.newest_rows(kept).where("removed").count() == 0
    rows.unpersist()
    repaired = tables.repair_stats_table(spark, folder)
    assert Counter(map(str, repaired.collect())) == Counter(map(str, kept.collect()))


def test_a_row_written_very_often_is_removed_as_often(spark):
    row = stored.hourly_stats_base(spark, data_dir("odd")).limit(1)
    many = row.crossJoin(spark.range(25_001)).drop("id")
    counts = {r.removed: r["count"] for r in tbl.newest_rows(many).groupBy("removed").count().collect()}
    assert counts == {False: 1, True: 25_000}
