import math

from pyspark.sql import functions as F

from hourglass.functions import codec
from hourglass.operators import readings as rd
from tests.helpers import envelope, reading


def _lenient(spark, payloads):
    return [r.asDict() for r in rd.decode_readings(envelope(spark, payloads), keep=("offset",)).orderBy("offset").collect()]


def test_lenient_value_forms(spark):
    rows = _lenient(spark, [
        reading(value="35.5"), reading(value='"35.5"'), reading(value="NaN"), reading(value='"NaN"'),
        reading(value="null"), '{"sensor_id": "A"}', reading(value="3"),
    ])
    assert rows[0]["value"] == 35.5
    assert rows[1]["value"] is None and rows[1]["sensor_id"] == "TMP-1"
    assert math.isnan(rows[2]["value"])
    assert rows[3]["value"] is None
    assert rows[4]["value"] is None
    assert rows[5]["value"] is None and rows[5]["sensor_type"] is None and rows[5]["sensor_id"] == "A"
    assert rows[6]["value"] == 3.0


def test_lenient_broken_payloads_give_nulls(spark):
    rows = _lenient(spark, ['{"sensor_id": "A", "val', "", None, "<html>502</html>", "[1, 2]"])
    for r in rows:
        assert all(r[f] is None for f in ("sensor_id", "sensor_type", "location", "value", "unit", "timestamp"))
    assert len(rows) == 5


def test_lenient_keeps_text_exactly(spark):
    r = _lenient(spark, [reading(sensor_type=" Temperature", location="HALL-1 ", unit="")])[0]
    assert (r["sensor_type"], r["location"], r["unit"]) == (" Temperature", "HALL-1 ", "")


def test_strict_accepts_and_rejects(spark):
    payloads = [
        reading(value="35.5"),                # accepted
        reading(value='"35.5"'),              # quoted decimal: accepted as 35.5
        reading(value="NaN"),                 # NaN kept
        reading(value='"abc"'),               # not numeric
        reading(value="null"),                # null value
        reading(location=None),               # null field
        '{"sensor_id": "A", "sensor_type": "temperature", "location": "x", "value": 1, "unit": "c"}',  # no timestamp
        reading(sensor_id=None),
        '{"sensor_id": 12, "sensor_type": "temperature", "location": "x", "value": 1, "unit": "c", "timestamp": "t"}',
        "{broken",
        None,
        "",
        reading(timestamp="nope"),            # time text is not checked here
    ]
    out = rd.strict_decode(envelope(spark, payloads)).orderBy("offset").collect()
    verdict = [r["reject_reason"] is None for r in out]
    assert verdict == [True, True, True, False, False, False, False, False, False, False, False, False, True]
    assert out[1]["value"] == 35.5
    assert math.isnan(out[2]["value"])
    assert out[8]["reject_reason"] == "sensor_id is not a string"
    assert len(out) == len(payloads)


def test_event_time_forms(spark):
    texts = [
        ("2025-03-03T10:00:00Z", "2025-03-03 10:00:00"),
        ("2025-03-03T19:00:00+09:00", "2025-03-03 10:00:00"),
        ("2025-03-03T10:00:00.123456+00:00", "2025-03-03 10:00:00.123456"),
        ("2025-03-03T07:30:00.5-02:30", "2025-03-03 10:00:00.5"),
        ("2025-03-03T10:00:00.1234567Z", None),
        ("2025-03-03 10:00:00Z", None),
        ("2025-02-30T10:00:00Z", None),
        ("1741300000", None),
        ("nope", None),
        ("", None),
        ("03/05/2025 10:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(codec.event_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    for (text, want), g in zip(texts, got):
        if want is None:
            assert g is None, text
        else:
            day, _, frac = want.partition(".")
            assert g == day + "." + frac.ljust(6, "0"), (text, g)


def test_keyed_json_round_trip(spark):
    from hourglass.operators.messages import keyed_messages

    payloads = [reading(value="NaN"), reading(sensor_id="", value="1.25"), reading(location=None, value="7"),
                reading(sensor_type='quote \\" and \\\\ back', value="-0.5")]
    readings = rd.decode_readings(envelope(spark, payloads), keep=("offset",))
    keyed = keyed_messages(readings.orderBy("offset"))
    back = rd.decode_readings(keyed.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
                              .withColumn("offset", F.monotonically_increasing_id())
                              .withColumn("timestamp", F.current_timestamp()), keep=())
    a = sorted((tuple(str(v) for v in r) for r in readings.drop("offset", "broker_timestamp").collect()))
    b = sorted((tuple(str(v) for v in r) for r in back.drop("broker_timestamp").collect()))
    assert a == b
    keys = sorted([r[0] for r in keyed.select(F.col("key").cast("string")).collect()], key=str)
    assert keys.count(None) == 1


def test_text_behind_an_object_makes_all_fields_null(spark):
    row = spark.createDataFrame([('{"seq": 5} x',), ('{"seq": 5} ',)], "t string")
    assert [r[0] for r in row.select(codec.json_object(F.col("t"), "seq bigint").getField("seq")).collect()] == [None, 5]
