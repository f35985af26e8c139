"""Service telemetry: log parsing, span histograms, quantiles and alerts.

Span histograms are one aggregation per (minute, dimensions) with a bucket
index computed per span, so Spark combines partial histograms before the
shuffle. Histogram quantiles are pure array expressions evaluated per row.
Threshold alerts evaluate each (rule, host) series in day slices that carry
the trailing hold period of the previous day, so no series is sorted in one
task for its whole life.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.arrays import let, running_max

# Syslog line: <pri>version time container_id container_name pid - - [body].
LOG_LINE = (r"(?s)^<[0-9]+>[0-9]+ "
            r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?"
            r"(Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-9]{2})?)? "
            r"(\S+) (\S+) [0-9]+ - -(?: (.*))?$")

# Container names of the monitoring stack, dropped from service logs.
MONITORING_CONTAINERS = ("^mon-(logspout|frontend|alertmanager|query-service|"
                         "otel-collector|clickhouse|zookeeper)")

# Upper bounds of the span latency histogram in milliseconds; an 18th
# bucket counts latencies above the last bound.
LATENCY_BOUNDS_MS = [0.1, 1.0, 2.0, 6.0, 10.0, 50.0, 100.0, 250.0, 500.0, 1000.0, 1400.0,
                     2000.0, 5000.0, 10000.0, 20000.0, 40000.0, 60000.0]
DEFAULT_DIMENSION = "default"
SPAN_DIMENSIONS = ["service_name", "span_name", "span_kind", "status_code",
                   "service_namespace", "deployment_environment", "host_name"]


def parse_logs(logs: DataFrame, line: str = "line") -> DataFrame:
    """Time, container id and name, and body of each syslog line.

    Unmatched lines keep a row with ``parsed`` false and null fields. Times
    are read to the microsecond; a time without a zone is UTC.
    """
    text = F.col(line)

    def part(i: int) -> Column:
        return F.regexp_extract(text, LOG_LINE, i)

    matched = text.rlike(LOG_LINE)
    fraction = F.substring(part(2), 1, 7)
    zone = part(3)
    offset = (F.when(zone == F.lit(""), F.lit("Z"))
              .when(zone == F.lit("Z"), zone)
              .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
              .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"),
                                                  F.substring(zone, 4, 2)))
              .otherwise(zone))
    stamp = F.try_to_timestamp(F.concat(part(1), fraction, offset))
    has_body = F.regexp_extract(text, r"(?s)^\S+ \S+ \S+ \S+ [0-9]+ - -( )", 1) == F.lit(" ")
    return logs.select(
        "received_at", matched.alias("parsed"),
        F.when(matched, stamp).alias("log_time"),
        F.when(matched, part(4)).alias("container_id"),
        F.when(matched, part(5)).alias("container_name"),
        F.when(matched & has_body, part(6)).alias("body"))


def exclude_containers(parsed_logs: DataFrame, pattern: str = MONITORING_CONTAINERS) -> DataFrame:
    """Drop rows whose container name matches ``pattern``; null names stay."""
    name = F.col("container_name")
    return parsed_logs.filter(name.isNull() | ~name.rlike(pattern))


def latency_ms(duration_ns: Column) -> Column:
    return duration_ns.cast("double") / F.lit(1e6)


def bucket_index(latency: Column, bounds: list[float] = LATENCY_BOUNDS_MS) -> Column:
    """Index of the histogram bucket: the number of bounds below the latency."""
    expr = F.lit(len(bounds))
    for i in reversed(range(len(bounds))):
        expr = F.when(latency <= F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr


def span_metrics(spans: DataFrame, bounds: list[float] = LATENCY_BOUNDS_MS) -> DataFrame:
    """Calls, latency sum and an 18-bucket histogram per minute and dimensions."""
    lat = latency_ms(F.col("duration_ns"))
    rows = spans.select(
        F.date_trunc("minute", "start_time").alias("window_start"),
        "service_name", "span_name", "span_kind", "status_code",
        F.coalesce(F.col("resource.service_namespace"), F.lit(DEFAULT_DIMENSION))
         .alias("service_namespace"),
        F.coalesce(F.col("resource.deployment_environment"), F.lit(DEFAULT_DIMENSION))
         .alias("deployment_environment"),
        F.col("resource.host_name").alias("host_name"),
        lat.alias("lat"), bucket_index(lat, bounds).alias("bucket"))
    counts = [F.count_if(F.col("bucket") == F.lit(i)).alias(f"b{i}") for i in range(len(bounds) + 1)]
    agg = rows.groupBy("window_start", *SPAN_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("lat").alias("latency_sum_ms"), *counts)
    return agg.select("window_start", *SPAN_DIMENSIONS, "calls", "latency_sum_ms",
                      F.array(*[F.col(f"b{i}") for i in range(len(bounds) + 1)])
                      .alias("bucket_counts"))


def _ratio(num: Column, den: Column) -> Column:
    """IEEE division: x/0 is +-Infinity and 0/0 is NaN (never an error)."""
    return (F.when(den != 0, num / den)
            .when(num > 0, F.lit(float("inf")))
            .when(num < 0, F.lit(float("-inf")))
            .otherwise(F.lit(float("nan"))))


def histogram_quantile(q: Column, bounds: Column, counts: Column) -> Column:
    """Interpolated quantile ``q`` of a cumulative histogram.

    NaN q gives NaN, q < 0 -Infinity, q > 1 +Infinity. Buckets are sorted
    by bound, equal bounds summed, counts made monotone by a running
    maximum. NaN for null or unequal arrays, fewer than two buckets, no
    +Infinity bucket or no observations. Otherwise the first bucket (the
    last excluded) whose count reaches q times the total is interpolated
    linearly from the previous bound, or from 0.
    """
    nan, inf = F.lit(float("nan")), F.lit(float("inf"))
    pairs = F.sort_array(F.arrays_zip(bounds.alias("b"), counts.alias("c")))

    def buckets(p: Column) -> Column:
        uniq = F.array_distinct(F.transform(p, lambda x: x["b"]))
        summed = F.transform(uniq, lambda b: F.aggregate(
            F.filter(p, lambda x: x["b"] == b), F.lit(0.0), lambda acc, x: acc + x["c"]))
        return F.struct(uniq.alias("b"), running_max(summed).alias("c"))

    def located(h: Column) -> Column:
        n = F.size(h["b"])
        rank = q * F.element_at(h["c"], -1)
        first_hit = F.aggregate(F.sequence(F.lit(0), n - 2), F.lit(-1),
                                lambda acc, j: F.when((acc < 0) & (F.get(h["c"], j) >= rank), j)
                                .otherwise(acc))
        return F.struct(h["b"].alias("b"), h["c"].alias("c"), n.alias("n"), rank.alias("rank"),
                        F.when(first_hit < 0, n - 1).otherwise(first_hit).alias("i"))

    def value(x: Column) -> Column:
        i, n, b, c = x["i"], x["n"], x["b"], x["c"]
        bound_i = F.get(b, i)
        prev_b = F.when(i == 0, F.lit(0.0)).otherwise(F.get(b, i - 1))
        prev_c = F.when(i == 0, F.lit(0.0)).otherwise(F.get(c, i - 1))
        interp = prev_b + _ratio((bound_i - prev_b) * (x["rank"] - prev_c), F.get(c, i) - prev_c)
        total = F.element_at(c, -1)
        return (F.when((n < 2) | (F.element_at(b, -1) != inf) | (total == 0), nan)
                .when(i == n - 1, F.get(b, n - 2))
                .when((i == 0) & (bound_i <= 0), bound_i)
                .otherwise(interp))

    invalid = (bounds.isNull() | counts.isNull() | (F.size(bounds) != F.size(counts)) | (F.size(bounds) == 0)
               | F.exists(bounds, lambda b: b.isNull()) | F.exists(counts, lambda c: c.isNull()))
    return (F.when(F.isnan(q), nan)
            .when(q < 0, -inf)
            .when(q > 1, inf)
            .when(invalid, nan)
            .otherwise(let(buckets(pairs), lambda h: let(located(h), value))))


def quantiles_of_histograms(samples: DataFrame) -> DataFrame:
    """One quantile value per histogram sample row."""
    return samples.select("sample_time", "service_name", "quantile",
                          histogram_quantile(F.col("quantile"), F.col("bounds"), F.col("counts"))
                          .alias("value"))


def quantile_of_fixed_buckets(q: float, bounds: list[float], cumulative: list[Column]) -> Column:
    """``histogram_quantile`` for known, sorted, distinct finite ``bounds``
    followed by +Infinity, with non-decreasing ``cumulative`` counts.

    Sorting, merging and the running maximum are then no-ops, so the rule
    reduces to a CASE chain over plain columns that stays in generated code.
    """
    n = len(cumulative)
    total = cumulative[-1]
    rank = F.lit(q) * total
    value = F.lit(bounds[-1])  # the +Infinity bucket answers with the last finite bound
    for i in reversed(range(n - 1)):
        prev_b = F.lit(0.0) if i == 0 else F.lit(bounds[i - 1])
        prev_c = F.lit(0.0) if i == 0 else cumulative[i - 1]
        interp = prev_b + _ratio((F.lit(bounds[i]) - prev_b) * (rank - prev_c),
                                 cumulative[i] - prev_c)
        here = F.lit(bounds[i]) if (i == 0 and bounds[0] <= 0) else interp
        value = F.when(cumulative[i] >= rank, here).otherwise(value)
    return F.when(total == 0, F.lit(float("nan"))).otherwise(value)


def service_p99(span_histograms: DataFrame, bounds: list[float] = LATENCY_BOUNDS_MS,
                q: float = 0.99) -> DataFrame:
    """Per minute and service: calls and the q-quantile from summed buckets."""
    width = len(bounds) + 1
    summed = span_histograms.groupBy("window_start", "service_name").agg(
        F.sum("calls").alias("calls"),
        *[F.sum(F.col("bucket_counts")[i]).alias(f"b{i}") for i in range(width)])
    running, acc = [], F.lit(0.0)
    for i in range(width):
        acc = acc + F.col(f"b{i}").cast("double")
        running.append(acc.alias(f"c{i}"))
    with_cum = summed.select("window_start", "service_name", "calls", *running)
    cumulative = [F.col(f"c{i}") for i in range(width)]
    return with_cum.select("window_start", "service_name", F.col("calls").cast("bigint"),
                           quantile_of_fixed_buckets(q, bounds, cumulative).alias("p99_ms"))


def hourly_latency_quantiles(spans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per UTC hour and service.

    ``percentile_approx`` keeps a mergeable sketch per group, returns values
    that occur in the group, and with accuracy A has rank error at most
    1/A of the group size.
    """
    lat = latency_ms(F.col("duration_ns"))
    agg = spans.groupBy(F.date_trunc("hour", "start_time").alias("hour_start"), "service_name") \
        .agg(F.count(F.lit(1)).alias("spans"),
             F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy).alias("p"))
    return agg.select("hour_start", "service_name", "spans",
                      F.col("p")[0].alias("p50_ms"), F.col("p")[1].alias("p95_ms"),
                      F.col("p")[2].alias("p99_ms"))


COMPARISONS = {">": lambda v, t: v > t, ">=": lambda v, t: v >= t, "<": lambda v, t: v < t}
SLICE_SECONDS = 86_400


def breaks(value: Column, comparison: Column, threshold: Column) -> Column:
    """True when a non-null, non-NaN value compares true with the threshold."""
    cond = F.lit(False)
    for op, fn in COMPARISONS.items():
        cond = F.when(comparison == F.lit(op), fn(value, threshold)).otherwise(cond)
    return F.coalesce(value.isNotNull() & ~F.isnan(value) & cond, F.lit(False))


def threshold_alerts(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """One alert per (rule, sample) that breaks the rule long enough.

    A sample at t fires when it breaks the rule and, for a hold of h > 0
    seconds, its (rule, host) series has a sample at or before t - h and no
    sample in [t - h, t] that does not break. Series are evaluated in day
    slices; each slice also holds the h seconds before it as context rows, which are checked but never emitted.
    """
    joined = (samples.join(rules, "metric_name")
              .select("rule_name", F.col("labels.host_name").alias("host_name"), "sample_time",
                      "value", "severity", "summary", "hold_seconds",
                      breaks(F.col("value"), F.col("comparison"), F.col("threshold"))
                      .alias("is_breaking")))
    series = ["rule_name", "host_name"]
    first_seen = joined.groupBy(*series).agg(F.min("sample_time").alias("first_time"))
    secs = F.unix_seconds("sample_time")
    slice_id = F.floor(secs / F.lit(SLICE_SECONDS))
    own = joined.withColumn("slice", slice_id).withColumn("context", F.lit(False))
    last_slice = F.floor((secs + F.col("hold_seconds")) / F.lit(SLICE_SECONDS))
    carried = (joined.withColumn("slice", F.explode(F.when(last_slice > slice_id, F.sequence(slice_id + 1, last_slice))))
               .withColumn("context", F.lit(True)))
    w = (Window.partitionBy(*series, "slice").orderBy("sample_time")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    checked = (own.unionByName(carried)
               .withColumn("last_ok", F.max(F.when(~F.col("is_breaking"), F.col("sample_time")))
                           .over(w))
               .filter(~F.col("context") & F.col("is_breaking")))
    start = F.col("sample_time") - F.make_interval(secs=F.col("hold_seconds").cast("decimal(18,6)"))
    fires = (F.col("hold_seconds") == 0) | (
        (F.col("first_time") <= start) & (F.col("last_ok").isNull() | (F.col("last_ok") < start)))
    known = checked.join(
        first_seen.withColumnRenamed("rule_name", "_r").withColumnRenamed("host_name", "_h"),
        (F.col("rule_name") == F.col("_r")) & F.col("host_name").eqNullSafe(F.col("_h")), "left")
    return (known.filter(fires)
            .select("rule_name", "host_name", "sample_time", "value", "severity", "summary"))
