import math

from pyspark.sql import functions as F

from hourglass.operators.generate import generate_readings
from hourglass.operators.readings import decode_readings


def _dims(spark):
    roster = spark.createDataFrame(
        [(f"S{i:03d}", t, f"loc-{i % 3}", u) for i, (t, u) in
         enumerate([("temperature", "celsius"), ("humidity", "percent"), ("pressure", "hPa"), ("vibration", "mm/s")] * 5)],
        "sensor_id string, sensor_type string, location string, unit string")
    bands = spark.createDataFrame(
        [("temperature", "celsius", 20.0, 30.0, 15.0, 35.0), ("humidity", "percent", 40.0, 70.0, 20.0, 90.0),
         ("pressure", "hPa", 1000.0, 1020.0, 990.0, 1030.0)],
        "sensor_type string, unit string, normal_min double, normal_max double, range_min double, range_max double")
    return roster, bands


def test_shares_and_uniform_pick(spark):
    roster, bands = _dims(spark)
    n = 200_000
    g = generate_readings(spark, roster, bands, n=n, seed=5).join(bands, "sensor_type")
    shares = g.agg(
        F.avg(((F.col("value") >= F.col("normal_min")) & (F.col("value") <= F.col("normal_max"))).cast("int")).alias("normal"),
        F.avg((F.col("value") < F.col("normal_min")).cast("int")).alias("low"),
        F.avg((F.col("value") > F.col("normal_max")).cast("int")).alias("high"),
        F.min(F.col("value") - F.col("range_min")).alias("lo_gap"), F.min(F.col("range_max") - F.col("value")).alias("hi_gap"),
    ).first()
    assert abs(shares.normal - 0.90) < 0.01 and abs(shares.low - 0.05) < 0.01 and abs(shares.high - 0.05) < 0.01
    assert shares.lo_gap >= 0 and shares.hi_gap >= 0
    per = [r[0] for r in g.groupBy("sensor_id").count().select("count").collect()]
    s = 15
    assert len(per) == s
    sd = math.sqrt(n * (1 / s) * (1 - 1 / s))
    assert all(abs(c - n / s) <= 5 * sd for c in per)


def test_deterministic_across_partitioning(spark):
    roster, bands = _dims(spark)
    a = generate_readings(spark, roster, bands, n=5000, seed=9, partitions=1)
    b = generate_readings(spark, roster, bands, n=5000, seed=9, partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    first = a.where("id = 3").first()
    assert first.timestamp == "2025-03-03T00:00:01.500000Z"


def test_published_messages_decode(spark):
    from hourglass.operators.messages import keyed_messages

    roster, bands = _dims(spark)
    keyed = keyed_messages(generate_readings(spark, roster, bands, n=100, seed=1))
    env = keyed.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                       F.current_timestamp().alias("timestamp"), "key", "value")
    back = decode_readings(env, keep=())
    assert back.where("sensor_id is null or value is null or timestamp is null").count() == 0
