"""Every query that SQL can state, compared with its DuckDB reference on
the sf0.01 tables and on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from msglog.plans import broker, jobs, log_health, traffic

CASES = {
    "message_rate_job": (jobs.message_rate_job, jobs.MESSAGE_RATE_PER_SECOND_SQL),
    "keyed_window_sum": (jobs.keyed_window_sum, jobs.BYTES_PER_ROUTING_KEY_WINDOW_SQL),
    "tumbling_window": (jobs.tumbling_window, jobs.TUMBLING_WINDOW_BOUNDS_SQL),
    "route_fanout": (jobs.route_fanout, jobs.FANOUT_COPIES_SQL),
    "date_bucket": (jobs.date_bucket, jobs.DATE_BUCKET_SQL),
    "time_uuid": (jobs.time_uuid, jobs.TIME_UUID_SQL),
    "unrouted_requests": (broker.unrouted_requests, broker.UNROUTED_REQUESTS_SQL),
    "fanout_amplification": (broker.fanout_amplification, broker.FANOUT_AMPLIFICATION_SQL),
    "binding_audit": (broker.binding_audit, broker.BINDING_AUDIT_SQL),
    "stale_bindings": (broker.stale_bindings, broker.STALE_BINDINGS_SQL),
    "delivery_binding_mismatch": (broker.delivery_binding_mismatch, broker.DELIVERY_BINDING_MISMATCH_SQL),
    "publish_rate_by_exchange": (broker.publish_rate_by_exchange, broker.PUBLISH_RATE_BY_EXCHANGE_SQL),
    "request_retries": (broker.request_retries, broker.REQUEST_RETRIES_SQL),
    "dedup_deliveries": (log_health.dedup_deliveries, log_health.DEDUP_DELIVERIES_SQL),
    "duplicate_log_rows": (log_health.duplicate_log_rows, log_health.DUPLICATE_LOG_ROWS_SQL),
    "redelivery_stats": (log_health.redelivery_stats, log_health.REDELIVERY_STATS_SQL),
    "queue_daily_volume": (log_health.queue_daily_volume, log_health.QUEUE_DAILY_VOLUME_SQL),
    "clock_skew_report": (log_health.clock_skew_report, log_health.CLOCK_SKEW_REPORT_SQL),
    "late_rows": (log_health.late_rows, log_health.LATE_ROWS_SQL),
    "message_rate_by_queue": (traffic.message_rate_by_queue, traffic.MESSAGE_RATE_BY_QUEUE_SQL),
    "peak_second_per_day": (traffic.peak_second_per_day, traffic.PEAK_SECOND_PER_DAY_SQL),
    "message_rate_filled": (traffic.message_rate_filled, traffic.MESSAGE_RATE_FILLED_SQL),
    "end_to_end_latency": (traffic.end_to_end_latency, traffic.END_TO_END_LATENCY_SQL),
    "burst_sessions": (traffic.burst_sessions, traffic.BURST_SESSIONS_SQL),
    "minute_rollup": (traffic.minute_rollup, traffic.MINUTE_ROLLUP_SQL),
    "heavy_hitter_bodies": (traffic.heavy_hitter_bodies, traffic.HEAVY_HITTER_BODIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, data_dir), duck(data_dir), sql)
