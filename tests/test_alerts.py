from pyspark.sql import functions as F

from hourglass.operators import alerts as al
from hourglass.operators import readings as rd
from hourglass.session import scratch_dir
from hourglass.streaming.alerts import alert_batch_writer, read_alerts
from tests.helpers import envelope, reading


def _bands(spark):
    return spark.createDataFrame(
        [("temperature", "celsius", 20.0, 30.0, 15.0, 35.0), ("humidity", "percent", 40.0, 70.0, 20.0, 90.0),
         ("pressure", "hPa", 1000.0, 1020.0, 990.0, 1030.0)],
        "sensor_type string, unit string, normal_min double, normal_max double, range_min double, range_max double")


CASES = [
    ("temperature", "35.5", ("HIGH", 30.0)),
    ("temperature", "19.99", ("LOW", 20.0)),
    ("temperature", "20.0", None),
    ("temperature", "30.0", None),
    ("humidity", "70.01", ("HIGH", 70.0)),
    ("pressure", "990.0", ("LOW", 1000.0)),
    ("vibration", "45.0", None),
    ("Temperature", "45.0", None),
    (" temperature", "45.0", None),
    ("temperature", "NaN", None),
    ("temperature", "null", None),
    ("temperature", '"36.0"', ("HIGH", 30.0)),
]


def test_alert_boundaries(spark):
    payloads = [reading(sensor_id="TEMP-001", sensor_type=t, location="factory-A", value=v) for t, v, _ in CASES]
    acc = rd.accepted(rd.strict_decode(envelope(spark, payloads)))
    alerts = al.alerts_from_strict(acc, _bands(spark)).orderBy("offset").collect()
    want = [(i, e) for i, (_, _, e) in enumerate(CASES) if e]
    assert [(a.offset, (a.alertType, a.threshold)) for a in alerts] == want


def test_alert_renderings(spark):
    payload = reading(sensor_id="TEMP-001", sensor_type="temperature", location="factory-A", value="35.5")
    acc = rd.accepted(rd.strict_decode(envelope(spark, [payload, payload])))
    alerts = al.alerts_from_strict(acc, _bands(spark))
    texts = [r[0] for r in alerts.select(al.alert_text(alerts)).collect()]
    assert texts == ["ALERT[HIGH] TEMP-001: 35.50 celsius (threshold: 30.00) at factory-A"] * 2
    ids = {r.alertId for r in alerts.collect()}
    assert len(ids) == 2  # two messages, two ids; the same message always gets the same id
    again = {r.alertId for r in al.alerts_from_strict(acc, _bands(spark)).collect()}
    assert ids == again
    js = alerts.select(al.alert_json(alerts).alias("j"))
    back = js.select(F.from_json("j", "alertId string, value double, threshold double, detectedAt string").alias("a"))
    assert all(r.a.value == 35.5 and r.a.threshold == 30.0 and r.a.detectedAt for r in back.collect())
    keys = js.select(F.expr("json_object_keys(j)")).first()[0]
    assert sorted(keys) == sorted(["alertId", "sensorId", "sensorType", "location", "value", "unit", "alertType",
                                   "threshold", "timestamp", "detectedAt"])


def test_reading_text_half_up(spark):
    df = spark.createDataFrame([("S", "t", 0.125, "l"), ("S", "t", float("nan"), "l")],
                               "sensor_id string, sensor_type string, value double, location string")
    got = [r[0] for r in df.select(al.reading_text(df)).collect()]
    assert got == ["SensorReading{sensorId='S', type='t', value=0.13, location='l'}",
                   "SensorReading{sensorId='S', type='t', value=NaN, location='l'}"]


def test_top_alerting_sensors_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [(f"S{rnd.randint(0, 30):02d}", rnd.choice(["LOW", "HIGH"])) for _ in range(500)]
    df = spark.createDataFrame(rows, "sensorId string, alertType string")
    got = [tuple(r) for r in al.top_alerting_sensors(df, 10).collect()]
    counts = {}
    for s, t in rows:
        c = counts.setdefault(s, [0, 0, 0])
        c[0] += 1
        c[1 if t == "LOW" else 2] += 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    assert got == [(i + 1, s, *c) for i, (s, c) in enumerate(want)]


def test_alert_files_replay_is_idempotent(spark):
    from hourglass.session import scratch_dir
    from hourglass.sources import sinks

    payloads = [reading(sensor_id=f"TEMP-{i}", sensor_type="temperature", location="factory-A", value="36.0")
                for i in range(5)]
    alerts = al.alerts_from_strict(rd.accepted(rd.strict_decode(envelope(spark, payloads))), _bands(spark))
    out = scratch_dir(spark, "alert-files-test")
    sinks.write_alert_files(alerts, out, batch_id=3)
    sinks.write_alert_files(alerts, out, batch_id=3)   # replay of the same micro-batch
    sinks.write_alert_files(alerts.limit(2), out, batch_id=4, max_records_per_file=1)
    lines = sinks.read_alert_files(spark, out)
    assert lines.where("batch = 3").count() == 5
    assert lines.where("batch = 4").select("file").distinct().count() == 2
    day = lines.select("dt").distinct().collect()
    assert len(day) == 1 and len(day[0].dt) == 10
    back = lines.select(F.from_json("value", "sensorId string, alertType string").alias("a")).select("a.*")
    assert back.where("alertType = 'HIGH'").count() == 7


def test_the_job_holds_only_what_its_outputs_need(spark, monkeypatch):
    """Made-up readings: three normal ones, two alerts and a message that is no reading."""
    payloads = [reading(value=v) for v in (25.0, 22.0, 24.0, 99.0, -5.0)] + ["no reading"]
    # A type with two bands: rejected messages are still kept once.
    bands = _bands(spark).unionByName(_bands(spark))
    batch, held = envelope(spark, payloads), []
    persist = type(batch).persist

    def noted(df, *level):
        held.append(df.count())
        return persist(df, *level)

    monkeypatch.setattr(type(batch), "persist", noted)
    work = scratch_dir(spark, "held-alerts")
    alert_batch_writer(bands, f"{work}/alerts", f"{work}/rejects")(batch, 0)
    assert held == [5]
    assert sorted(r.value for r in read_alerts(spark, f"{work}/alerts").collect()) == [-5.0, -5.0, 99.0, 99.0]
    rejects = spark.read.parquet(f"{work}/rejects")
    assert rejects.columns == ["topic", "partition", "offset", "reject_reason", "payload", "batch"]
    assert [(r.offset, r.payload) for r in rejects.collect()] == [(5, "no reading")]
