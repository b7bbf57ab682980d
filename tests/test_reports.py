"""Reports and file sinks whose results have no reference SQL, against counts made another way."""

import json
from collections import Counter, defaultdict

import pytest

from hourglass.functions import codec
from hourglass.plans import alerting, messages, readings
from hourglass.streaming.rolling import Limits
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_reject_reasons_account_for_every_rejected_message(spark, folder):
    counts = {r.reject_reason: r.message_count for r in readings.reject_reasons(spark, folder).collect()}
    assert counts == Counter(r.reject_reason for r in readings.strict_rejects(spark, folder).collect())
    assert sum(counts.values()) + readings.parse_readings_strict(spark, folder).count() == messages.batch_record_counts(spark, folder).groupBy().sum("record_count").first()[0]


def test_daily_estimates_lie_near_the_exact_counts(spark, folder):
    days = defaultdict(set)
    parsed = readings.parse_readings(spark, folder)
    for r in parsed.select("sensor_id", codec.event_time(parsed["timestamp"]).cast("date").alias("day")).collect():
        if r.sensor_id and r.day:
            days[r.day].add(r.sensor_id)
    estimates = {r.day: r.active_sensors_estimate for r in messages.approx_active_sensors_daily(spark, folder).collect()}
    assert estimates.keys() == days.keys()
    assert all(abs(estimates[day] - len(own)) <= max(1, 0.05 * len(own)) for day, own in days.items())


def test_alert_files_hold_every_alert(spark, folder, tmp_path):
    alerts = Counter(r.alertId for r in alerting.sensor_alerts(spark, folder).collect())
    written = alerting.alert_day_folders(spark, folder, str(tmp_path / "days")).collect()
    assert sum(r.alert_count for r in written) == alerts.total()
    lines = [line for path in (tmp_path / "days").glob("dt=*/batch=*/*.txt") for line in path.read_text().splitlines()]
    assert Counter(json.loads(line)["alertId"] for line in lines) == alerts


def test_alert_files_roll_by_size_age_and_idle_time(spark, folder, tmp_path):
    limits = Limits(max_bytes=500, max_age_ms=12 * 3_600_000, max_idle_ms=8 * 3_600_000)
    files = alerting.alert_file_rolling(spark, folder, limits, str(tmp_path / "rolled")).collect()
    alerts = Counter(r.alertId for r in alerting.sensor_alerts(spark, folder).collect())
    texts = [path.read_text() for path in (tmp_path / "rolled").glob("dt=*/batch=*/*.txt")]
    assert Counter(json.loads(line)["alertId"] for text in texts for line in text.splitlines()) == alerts
    assert sorted((len(t.splitlines()), len(t.encode())) for t in texts) == sorted((f.line_count, f.bytes) for f in files)
    assert {"size", "idle"} <= {f.closed_by for f in files}
    assert all((f.bytes >= 500) == (f.closed_by == "size") for f in files)
    assert all((f.closed_at - f.opened_at).total_seconds() <= 12 * 3600 for f in files)
