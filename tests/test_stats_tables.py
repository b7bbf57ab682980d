import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hourglass.operators import readings as rd
from hourglass.operators import stats
from hourglass.operators import tables as tbl
from hourglass.plans import tables as jobs
from hourglass.schemas import HOURLY_STATS_COLUMNS, STATS_KEYS
from hourglass.session import scratch_dir
from hourglass.sources import tables
from hourglass.sources.envelope import envelope_file_stream
from hourglass.streaming import hourly
from tests.conftest import data_dir
from tests.helpers import envelope, reading

DAY = "2024-03-01"


def _r(sensor, t, v, stype=None):
    stype = stype or ("temperature" if sensor.startswith("TEMP") else "humidity")
    return reading(sensor_id=sensor, sensor_type=stype, location="factory-A", value=v, timestamp=f"{DAY}T{t}")


BATCH0 = [_r("TEMP-001", "10:00:00Z", "20.0"), _r("TEMP-001", "10:30:00Z", "22.0"),
          _r("TEMP-001", "10:59:59.999999Z", "27.0"), _r("TEMP-001", "11:00:00Z", "25.0"),
          _r("HUMID-001", "19:15:00+09:00", "50.0"), _r("HUMID-001", "10:45:00Z", "null")]
BATCH1 = [_r("TEMP-001", "10:10:00Z", "31.0"), _r("TEMP-001", "12:00:00Z", "24.0")]


def _table(spark, mode):
    work = scratch_dir(spark, f"test-{mode}")
    name = tbl.run_table_name(spark, "hourly_stats")
    tbl.create_stats_table(spark, name, f"{work}/table")
    return name, hourly.batch_writer(name, mode, state_dir=f"{work}/state"), f"{work}/state"


def _rows(spark, name):
    out = {}
    for r in tbl.read_stats(spark, name).collect():
        out[(r.sensor_id, r.window_start.hour)] = (r.avg_value, r.min_value, r.max_value,
                                                   None if r.stddev_value is None else round(r.stddev_value, 6),
                                                   r.reading_count)
    return out


@pytest.mark.parametrize("mode", ["replace", "accumulate"])
def test_two_batches(spark, mode):
    name, write, _ = _table(spark, mode)
    write(envelope(spark, BATCH0, 0), 0)
    after0 = _rows(spark, name)
    assert after0[("TEMP-001", 10)] == (23.0, 20.0, 27.0, 3.605551, 3)
    assert after0[("TEMP-001", 11)] == (25.0, 25.0, 25.0, None, 1)
    assert after0[("HUMID-001", 10)] == (50.0, 50.0, 50.0, None, 2)
    b1 = envelope(spark, BATCH1, 10)
    write(b1, 1)
    after1 = _rows(spark, name)
    if mode == "replace":
        assert after1[("TEMP-001", 10)] == (31.0, 31.0, 31.0, None, 1)
    else:
        assert after1[("TEMP-001", 10)] == (25.0, 20.0, 31.0, 4.966555, 4)
    assert after1[("TEMP-001", 12)] == (24.0, 24.0, 24.0, None, 1)
    assert after1[("HUMID-001", 10)] == (50.0, 50.0, 50.0, None, 2)
    write(b1, 1)  # replayed batch
    write(envelope(spark, [], 20), 2)  # empty batch
    assert _rows(spark, name) == after1


def test_accumulate_equals_direct_aggregate(spark, sf01):
    """Any split of the readings into batches recombines to the single aggregate."""
    msgs = spark.read.parquet(os.path.join(sf01, "sensor_messages.parquet"))
    name, write, state = _table(spark, "accumulate")
    for i, part in enumerate(msgs.randomSplit([0.3, 0.2, 0.5], seed=7)):
        write(part, i)
    got = {tuple(r[:5]): r for r in tbl.read_stats(spark, name).drop("processed_at").collect()}
    want = {tuple(r[:5]): r for r in stats.hourly_stats(rd.series_readings(msgs)).drop("processed_at").collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g.reading_count == w.reading_count
        for c in ("avg_value", "min_value", "max_value", "stddev_value"):
            a, b = g[c], w[c]
            if a is None or b is None:
                assert a is None and b is None, (k, c)
            elif a != a or b != b:
                assert a != a and b != b, (k, c)
            else:
                assert abs(a - b) <= 1e-9 * max(1.0, abs(b)), (k, c, a, b)
    loads = hourly.read_loads(spark, state).orderBy("batch_id").collect()
    assert sum(r.record_count for r in loads) == msgs.count()


def test_partition_traps(spark):
    """Other partitions survive; null and '' types; '007' vs '7'; columns land in place."""
    name, _, _ = _table(spark, "replace")
    base = [
        ("2024-03-01T10:00:00Z", "A", "temperature", "x"), ("2024-03-02T10:00:00Z", "B", "humidity", "y"),
        ("2024-03-01T10:00:00Z", "C", None, "z"), ("2024-03-01T11:00:00Z", "D", "007", "w"),
        ("2024-03-01T11:00:00Z", "E", "7", "v"),
    ]

    def stats_rows(rows, value):
        df = spark.createDataFrame(
            [(k[0], k[1], k[2], k[3]) for k in rows], "t string, sensor_id string, sensor_type string, location string")
        return df.select(F.col("t").cast("timestamp").alias("window_start"),
                         (F.col("t").cast("timestamp") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "sensor_id", "sensor_type", "location",
                         *[F.lit(value).cast("double").alias(c) for c in ("avg_value", "min_value", "max_value", "stddev_value")],
                         F.lit(1).cast("bigint").alias("reading_count"), F.current_timestamp().alias("processed_at"))

    tbl.overwrite_partitions(spark, stats_rows(base, 1.0), name)
    tbl.upsert_replace(spark, stats_rows([("2024-03-01T10:00:00Z", "F", "", "u"),
                                          ("2024-03-01T10:00:00Z", "A", "temperature", "x")], 2.0), name)
    got = {r.sensor_id: r for r in tbl.read_stats(spark, name).collect()}
    assert set(got) == {"A", "B", "C", "D", "E", "F"}
    assert got["A"].avg_value == 2.0 and got["B"].avg_value == 1.0 and got["C"].avg_value == 1.0
    assert got["F"].sensor_type is None and got["C"].sensor_type is None
    assert got["D"].sensor_type == "007" and got["E"].sensor_type == "7"
    assert got["A"].location == "x" and got["B"].location == "y"
    assert tbl.read_stats(spark, name).columns == HOURLY_STATS_COLUMNS
    with pytest.raises(ValueError):
        dup = stats_rows([("2024-03-01T10:00:00Z", "A", "temperature", "x")] * 2, 3.0)
        tbl.upsert_replace(spark, dup, name)


def test_a_small_streamed_load_takes_few_tasks(spark):
    name, write, _ = _table(spark, "replace")
    land = scratch_dir(spark, "small-load")
    envelope(spark, BATCH0, 0).write.parquet(land)
    partitions, tasks = spark.conf.get("spark.sql.shuffle.partitions"), []
    tracker = spark.sparkContext.statusTracker()

    def load(batch, batch_id):
        write(batch, batch_id)
        jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
        tasks.extend(tracker.getStageInfo(s).numTasks for j in jobs for s in j.stageIds if tracker.getStageInfo(s))

    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        query = envelope_file_stream(spark, land).writeStream.foreachBatch(load).option("checkpointLocation", f"{land}-checkpoint").start()
        query.processAllAvailable()
        query.stop()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len(_rows(spark, name)) == 3
    assert tasks and max(tasks) < 60


def test_replayed_batch_repeats_no_row_with_null_keys(spark):
    name, write, _ = _table(spark, "replace")
    nameless = reading(sensor_id=None, timestamp=f"{DAY}T10:00:00Z")
    write(envelope(spark, [nameless], 0), 0)
    write(envelope(spark, [nameless], 1), 1)
    assert tbl.read_stats(spark, name).count() == 2  # one row for each batch that had the key
    write(envelope(spark, [nameless], 1), 1)
    assert tbl.read_stats(spark, name).count() == 2


@pytest.mark.parametrize("mode", ["replace", "accumulate"])
def test_loads_go_on_after_a_rebuild(spark, mode):
    name, write, _ = _table(spark, mode)
    write(envelope(spark, BATCH0, 0), 0)
    before = tbl.read_stats(spark, name)
    backfill = stats.hourly_stats(rd.series_readings(envelope(spark, BATCH0, 0))).where("sensor_id = 'TEMP-001'")
    tbl.rebuild_table(spark, backfill, name, scratch_dir(spark, "rebuild-test"))
    assert before.count() == 3  # whoever has begun to read keeps the old rows
    assert set(_rows(spark, name)) == {("TEMP-001", 10), ("TEMP-001", 11)}
    write(envelope(spark, BATCH1, 10), 1)
    after = _rows(spark, name)
    assert set(after) == {("TEMP-001", 10), ("TEMP-001", 11), ("TEMP-001", 12)}
    assert after[("TEMP-001", 10)][4] == (1 if mode == "replace" else 4)


def _by_key(df):
    """Rows as tuples that begin with the key; values are text, so that NaN equals NaN, and an empty type is null, as stored."""
    df = df.withColumn("sensor_type", F.expr("nullif(sensor_type, '')"))
    values = [F.col(c).cast("string") for c in ("reading_count", "min_value", "max_value")]
    return Counter(tuple(r) for r in df.select(*STATS_KEYS, *values).collect())


def test_rebuilt_table_holds_all_messages(spark):
    folder = data_dir("sf0.001")
    assert _by_key(jobs.rebuild_stats_table(spark, folder)) == _by_key(jobs.load_stats(spark, folder))


def test_upsert_and_overwrite_jobs_change_only_what_they_load(spark):
    folder = data_dir("sf0.001")
    stored = _by_key(tables.hourly_stats_base(spark, folder))
    load = _by_key(jobs.load_stats(spark, folder, end=jobs.MERGE_LOAD_END))
    loaded = {row[:4]: row for row in load if None not in row[:4]}
    # Each stored row takes the values of the loaded row with its key; loaded rows without such a row are added.
    merged = Counter(loaded.get(row[:4], row) for row in stored.elements())
    merged.update(row for row in load.elements() if row[:4] not in loaded or row not in merged)
    assert _by_key(jobs.upsert_replace(spark, folder)) == merged

    day = _by_key(jobs.load_stats(spark, folder, jobs.OVERWRITE_LOAD_START, jobs.OVERWRITE_LOAD_END))
    replaced = {(row[0].date(), row[2]) for row in day}
    kept = Counter({r: n for r, n in stored.items() if (r[0].date(), r[2]) not in replaced})
    assert _by_key(jobs.overwrite_partitions(spark, folder)) == day + kept
