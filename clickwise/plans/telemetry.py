"""Telemetry jobs over service logs, spans, latency histograms and host metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import telemetry
from clickwise.operators.gold import bounded_broadcast
from clickwise.session import use_utc
from clickwise.sources.tables import read_table

# Alert rules are a configuration table; at most this many are broadcast.
RULES_BROADCAST_LIMIT = 100_000


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, name)


def parse_service_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time, container and body of every received syslog line."""
    return telemetry.parse_logs(_table(spark, base_dir, "service_logs"))


def exclude_monitoring_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed service logs without the monitoring stack's own lines."""
    return telemetry.exclude_containers(parse_service_logs(spark, base_dir))


def span_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls and latency histograms per minute and span dimensions."""
    return telemetry.span_metrics(_table(spark, base_dir, "trace_spans"))


def histogram_quantile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The requested quantile of every latency histogram sample."""
    return telemetry.quantiles_of_histograms(_table(spark, base_dir, "latency_buckets"))


def latency_alert_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """p99 latency per service and minute from the span histograms."""
    return telemetry.service_p99(span_metrics(spark, base_dir))


def service_latency_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate hourly latency percentiles per service."""
    return telemetry.hourly_latency_quantiles(_table(spark, base_dir, "trace_spans"))


def threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for host metric samples that break a rule long enough."""
    rules = bounded_broadcast(_table(spark, base_dir, "alert_rules"), RULES_BROADCAST_LIMIT)
    return telemetry.threshold_alerts(_table(spark, base_dir, "host_metrics"), rules)


# DuckDB statement for the span histograms.
SPAN_METRICS_SQL = """WITH s AS (
  SELECT date_trunc('minute', start_time) AS window_start, service_name, span_name, span_kind,
    status_code, coalesce(resource.service_namespace, 'default') AS service_namespace,
    coalesce(resource.deployment_environment, 'default') AS deployment_environment,
    resource.host_name AS host_name, duration_ns / 1e6 AS lat FROM trace_spans),
b AS (SELECT *, CASE WHEN lat <= 0.1 THEN 0 WHEN lat <= 1 THEN 1 WHEN lat <= 2 THEN 2
    WHEN lat <= 6 THEN 3 WHEN lat <= 10 THEN 4 WHEN lat <= 50 THEN 5 WHEN lat <= 100 THEN 6
    WHEN lat <= 250 THEN 7 WHEN lat <= 500 THEN 8 WHEN lat <= 1000 THEN 9 WHEN lat <= 1400 THEN 10
    WHEN lat <= 2000 THEN 11 WHEN lat <= 5000 THEN 12 WHEN lat <= 10000 THEN 13
    WHEN lat <= 20000 THEN 14 WHEN lat <= 40000 THEN 15 WHEN lat <= 60000 THEN 16 ELSE 17 END AS k
  FROM s)
SELECT window_start, service_name, span_name, span_kind, status_code, service_namespace,
  deployment_environment, host_name, count(*) AS calls, sum(lat) AS latency_sum_ms,
  [""" + ", ".join(f"count_if(k = {i})" for i in range(18)) + """] AS bucket_counts
FROM b GROUP BY ALL"""
