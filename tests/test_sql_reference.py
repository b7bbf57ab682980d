"""Each job compared with its reference SQL, run by DuckDB over the same tables."""

import pytest

from hourglass.plans import alerting, clusters, history, messages, readings, tables, words
from hourglass.plans.sql import statement
from tests.conftest import data_dir, duck_over, rows_match

JOBS = {
    "parse_readings": readings.parse_readings,
    "event_time_parse": readings.event_time_parse,
    "hourly_by_location": readings.hourly_by_location,
    "daily_stats": readings.daily_stats,
    "minutely_stats": readings.minutely_stats,
    "hourly_stats_with_alerts": readings.hourly_stats_with_alerts,
    "topic_end_offsets": messages.topic_end_offsets,
    "first_messages": messages.first_messages,
    "batch_record_counts": messages.batch_record_counts,
    "duplicate_payloads": messages.duplicate_payloads,
    "late_readings": messages.late_readings,
    "word_count_job": words.word_count_job,
    "word_totals": words.word_totals,
    "top_words": words.top_words,
    "word_ranking": words.word_ranking,
    "latest_stats": tables.latest_stats,
    "stats_by_type": tables.stats_by_type,
    "stats_partition_summary": tables.stats_partition_summary,
    "merge_match": tables.merge_match,
    "parse_readings_strict": readings.parse_readings_strict,
    "threshold_lookup": alerting.threshold_lookup,
    "filter_anomalies": alerting.filter_anomalies,
    "unknown_type_readings": alerting.unknown_type_readings,
    "unit_mismatch_readings": alerting.unit_mismatch_readings,
    "hourly_alert_counts": alerting.hourly_alert_counts,
    "top_alerting_sensors": alerting.top_alerting_sensors,
    "roster_mismatch_readings": messages.roster_mismatch_readings,
    "sensor_activity": messages.sensor_activity,
    "replace_loss_report": history.replace_loss_report,
    "cluster_status": clusters.cluster_status,
    "cluster_workers": clusters.cluster_workers,
    "worker_state_counts": clusters.worker_state_counts,
    "cluster_apps": clusters.cluster_apps,
    "cluster_active_apps": clusters.cluster_active_apps,
    "running_apps": clusters.running_apps,
    "app_lookup": clusters.app_lookup,
    "cluster_hourly_utilization": clusters.cluster_hourly_utilization,
    "app_last_seen": clusters.app_last_seen,
    "append_readings_evolving": tables.append_readings_evolving,
    "tokenize_lines": words.tokenize_lines,
    "message_quality_hourly": messages.message_quality_hourly,
    "alert_text": alerting.alert_text,
    "alert_episodes": alerting.alert_episodes,
    "worker_outages": clusters.worker_outages,
    "clean_readings": readings.clean_readings,
    "repair_stats_table": tables.repair_stats_table,
    "sensor_silence_gaps": messages.sensor_silence_gaps,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf01, duck, name):
    got = JOBS[name](spark, sf01)
    want = duck.execute(statement(name)).fetchall()
    rows_match([tuple(r) for r in got.collect()], want)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    """The same comparison on small tables with nulls, repeated rows and repeated keys."""
    folder = data_dir("odd")
    got = JOBS[name](spark, folder)
    want = duck_over(folder).execute(statement(name)).fetchall()
    rows_match([tuple(r) for r in got.collect()], want)
