"""Physical plan checks: no Python in the hot path, broadcast lookups, pruned scans, partial aggregation."""

import pytest

from hourglass.plans import alerting, clusters, messages, readings, words


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [readings.hourly_stats, readings.parse_readings_strict, alerting.alerts_json,
                                 messages.message_quality_hourly, words.word_totals, clusters.app_lookup,
                                 messages.roster_mismatch_readings])
def test_no_python_udf(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_hourly_stats_plan(spark, sf01):
    plan = _plan(readings.hourly_stats(spark, sf01))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "value:binary" in schema and "key" not in schema and "topic" not in schema
    assert "partial_stddev_samp" in plan


def test_band_lookup_broadcasts(spark, sf01):
    assert "BroadcastHashJoin" in _plan(alerting.threshold_lookup(spark, sf01))


def test_window_stats_shuffle_once(spark, sf01):
    import re

    plan = _plan(readings.hourly_stats(spark, sf01))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*sensor_id", plan)) == 1
