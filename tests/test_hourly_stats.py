from pyspark.sql import functions as F

from hourglass.plans import readings as R
from hourglass.plans.sql import statement
from tests.conftest import rows_match

STAT_COLS = ["window_start", "window_end", "sensor_id", "sensor_type", "location",
             "avg_value", "min_value", "max_value", "stddev_value", "reading_count"]


def test_hourly_stats_matches_sql(spark, sf01, duck):
    got = R.hourly_stats(spark, sf01).select(*STAT_COLS).collect()
    want = duck.execute(statement("hourly_stats")).fetchall()
    rows_match([tuple(r) for r in got], want, key_len=5)


def test_parse_readings_matches_sql(spark, sf01, duck):
    got = R.parse_readings(spark, sf01, keep=("partition", "offset"))
    assert got.count() == duck.execute("select count(*) from sensor_messages").fetchall()[0][0]
    cols = "partition, offset, sensor_id, sensor_type, location, unit, timestamp, broker_timestamp, value"
    want = duck.execute(f"select {cols.replace('offset', '\"offset\"')} from ({statement('readings')})").fetchall()
    got_rows = [tuple(r) for r in got.selectExpr(*cols.split(", ")).collect()]
    rows_match(got_rows, want, key_len=8)


def test_processed_at_is_one_run_time(spark, sf01):
    df = R.hourly_stats(spark, sf01)
    assert df.select(F.countDistinct("processed_at")).first()[0] == 1


def test_hourly_stats_matches_sql_on_odd_rows(spark):
    from tests.conftest import data_dir, duck_over

    folder = data_dir("odd")
    got = R.hourly_stats(spark, folder).select(*STAT_COLS).collect()
    want = duck_over(folder).execute(statement("hourly_stats")).fetchall()
    rows_match([tuple(r) for r in got], want, key_len=5)
