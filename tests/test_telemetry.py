"""Telemetry jobs against brute-force Python versions and DuckDB."""

import math
import re
from datetime import datetime, timedelta, timezone

import pandas as pd

from clickwise.operators import telemetry as tel
from clickwise.plans import telemetry as tp
from oracle import assert_same


def quantile_by_hand(q, bounds, counts):
    """Direct transcription of the quantile rules, for comparison."""
    if q is None or math.isnan(q):
        return math.nan
    if q < 0:
        return -math.inf
    if q > 1:
        return math.inf
    if bounds is None or counts is None or len(bounds) != len(counts):
        return math.nan
    if any(b is None for b in bounds) or any(c is None for c in counts):
        return math.nan
    merged = {}
    for b, c in zip(bounds, counts):
        merged[b] = merged.get(b, 0.0) + c
    bs = sorted(merged)
    cs, top = [], -math.inf
    for b in bs:
        top = max(top, merged[b])
        cs.append(top)
    if len(bs) < 2 or bs[-1] != math.inf or cs[-1] == 0:
        return math.nan
    rank = q * cs[-1]
    i = next((j for j in range(len(bs) - 1) if cs[j] >= rank), len(bs) - 1)
    if i == len(bs) - 1:
        return bs[-2]
    if i == 0 and bs[0] <= 0:
        return bs[0]
    b0, c0 = (0.0, 0.0) if i == 0 else (bs[i - 1], cs[i - 1])
    num, den = (bs[i] - b0) * (rank - c0), cs[i] - c0
    if den == 0:
        return math.nan if num == 0 else math.copysign(math.inf, num) + b0
    return b0 + num / den


def same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_quantile_example(spark):
    inf = float("inf")
    rows = [(q, [1.0, 2.0, 4.0, inf], [2.0, 6.0, 8.0, 10.0]) for q in (0.1, 0.5, 0.9)]
    rows += [(0.5, [1.0, 2.0], [1.0, 2.0]), (0.5, [1.0, inf], [0.0, 0.0]),
             (float("nan"), [1.0, inf], [1.0, 2.0]), (-1.0, [1.0, inf], [1.0, 2.0]),
             (2.0, [1.0, inf], [1.0, 2.0]), (0.5, [inf], [3.0]), (0.5, None, [1.0]),
             (0.5, [2.0, 1.0, 1.0, inf], [5.0, 1.0, 2.0, 9.0])]
    df = spark.createDataFrame(rows, "q double, b array<double>, c array<double>")
    out = df.select(tel.histogram_quantile(df.q, df.b, df.c).alias("v")).collect()
    for (q, b, c), r in zip(rows, out):
        assert same_float(r["v"], quantile_by_hand(q, b, c)), (q, b, c, r["v"])
    assert [r["v"] for r in out[:3]] == [0.5, 1.75, 4.0]


def test_quantiles_match_by_hand(spark, sf001):
    got = tp.histogram_quantile(spark, sf001).collect()
    src = spark.read.parquet(f"{sf001}/latency_buckets.parquet").collect()
    assert len(got) == len(src)
    want = sorted(quantile_by_hand(r["quantile"], r["bounds"], r["counts"]) for r in src)
    have = sorted(r["value"] for r in got)
    def key(v):
        return (math.isnan(v), v if not math.isnan(v) else 0)

    for a, b in zip(sorted(have, key=key), sorted(want, key=key)):
        assert same_float(a, b)


LINE = re.compile(r"^<\d+>\d+ (\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d+)?(Z|[+-](?:[01]\d|2[0-3])"
                  r"(?::?\d\d)?)? (\S+) (\S+) \d+ - -( (.*))?$", re.S)


def test_parse_logs_match_python(spark, sf001):
    got = tp.parse_service_logs(spark, sf001).toPandas()
    src = spark.read.parquet(f"{sf001}/service_logs.parquet").toPandas()
    assert len(got) == len(src)
    want = []
    for line in src["line"]:
        m = LINE.match(line)
        if not m:
            want.append((False, None, None, None, None))
            continue
        frac = (m.group(2) or "")[:7].ljust(7, "0") if m.group(2) else ""
        zone = m.group(3) or "Z"
        ts = datetime.strptime(m.group(1) + (frac or ""), "%Y-%m-%dT%H:%M:%S" +
                               (".%f" if frac else ""))
        if zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            digits = zone[1:].replace(":", "")
            off = timedelta(hours=int(digits[:2]), minutes=int(digits[2:] or 0))
            ts = ts - sign * off
        body = m.group(7) if m.group(6) else None
        want.append((True, ts, m.group(4), m.group(5), body))
    have = [(bool(r.parsed), None if pd.isna(r.log_time) else r.log_time.to_pydatetime(),
             r.container_id, r.container_name, r.body) for r in got.itertuples()]
    assert sorted(map(repr, have)) == sorted(map(repr, want))


def test_exclude_monitoring(spark):
    # Made-up container names for the test.
    names = [("mon-logspout-2",), ("mon-clickhouse",), ("mon-other",), ("Mon-frontend",),
             (None,), ("api",)]
    df = spark.createDataFrame(names, "container_name string")
    kept = sorted(str(r[0]) for r in tel.exclude_containers(df).collect())
    assert kept == ["Mon-frontend", "None", "api", "mon-other"]


def test_span_metrics_match_sql(spark, sf001):
    assert_same(tp.span_metrics(spark, sf001), sf001, tp.SPAN_METRICS_SQL)


def test_p99_uses_summed_histograms(spark, sf001):
    got = {(r["window_start"], r["service_name"]): r for r in
           tp.latency_alert_quantiles(spark, sf001).collect()}
    hist = tp.span_metrics(spark, sf001).toPandas()
    bounds = tel.LATENCY_BOUNDS_MS + [math.inf]
    for (w, s), g in hist.groupby(["window_start", "service_name"]):
        counts = [sum(x) for x in zip(*g["bucket_counts"])]
        cum = [float(sum(counts[: i + 1])) for i in range(len(counts))]
        row = got[(w.to_pydatetime(), s)]
        assert row["calls"] == g["calls"].sum()
        assert same_float(row["p99_ms"], quantile_by_hand(0.99, bounds, cum))


def test_approx_quantiles_rank_error(spark, sf001):
    got = tp.service_latency_quantiles_approx(spark, sf001).toPandas()
    spans = spark.read.parquet(f"{sf001}/trace_spans.parquet").toPandas()
    spans["lat"] = spans["duration_ns"] / 1e6
    spans["hour"] = spans["start_time"].dt.floor("h")
    for r in got.itertuples():
        lat = sorted(spans[(spans.hour == r.hour_start.tz_localize(spans.hour.dt.tz))
                           & (spans.service_name == r.service_name)]["lat"])
        assert len(lat) == r.spans
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            exact = math.ceil(q * len(lat))
            ranks = [i + 1 for i, x in enumerate(lat) if x == v]
            assert ranks, v
            assert min(abs(k - exact) for k in ranks) <= max(0.01 * len(lat), 1)


def test_empty_histogram_has_no_quantile(spark):
    rows = spark.createDataFrame([(0.5, [], [])], "q double, b array<double>, c array<double>")
    assert math.isnan(rows.select(tel.histogram_quantile(rows.q, rows.b, rows.c)).first()[0])


def test_alert_hold_of_three_days(spark):
    start = datetime(2024, 1, 1)
    times = [start + timedelta(hours=12 * k) for k in range(20)]
    values = [0.0 if k == 5 else 9.0 for k in range(20)]
    samples = spark.createDataFrame([("load", {"host_name": "a"}, t, v) for t, v in zip(times, values)],
                                    "metric_name string, labels map<string,string>, sample_time timestamp, value double")
    rules = spark.createDataFrame([("busy", "load", ">", 1.0, 3 * 86400, "high", "busy host")],
                                  "rule_name string, metric_name string, comparison string, threshold double, hold_seconds int, severity string, summary string")
    found = sorted(r.sample_time for r in tel.threshold_alerts(samples, rules).collect())
    assert found == times[12:]  # six samples cover three days, and the quiet one is the sixth


def test_threshold_alerts_brute_force(spark, sf001):
    got = tp.threshold_alerts(spark, sf001).toPandas()
    samples = spark.read.parquet(f"{sf001}/host_metrics.parquet").toPandas()
    rules = spark.read.parquet(f"{sf001}/alert_rules.parquet").toPandas()
    samples["host"] = samples["labels"].map(lambda x: x["host_name"])
    ops = {">": lambda v, t: v > t, ">=": lambda v, t: v >= t, "<": lambda v, t: v < t}
    want = []
    for rule in rules.itertuples():
        rows = samples[samples.metric_name == rule.metric_name]
        for host, series in rows.groupby("host", dropna=False):
            brk = [v is not None and not math.isnan(v) and ops[rule.comparison](v, rule.threshold)
                   for v in series["value"]]
            times = list(series["sample_time"])
            first = min(times)
            for t, v, b in zip(times, series["value"], brk):
                if not b:
                    continue
                if rule.hold_seconds:
                    start = t - timedelta(seconds=int(rule.hold_seconds))
                    if first > start:
                        continue
                    if any(not bb for tt, bb in zip(times, brk) if start <= tt <= t):
                        continue
                want.append((rule.rule_name, t))
    have = sorted((r.rule_name, r.sample_time) for r in got.itertuples())
    want = sorted(want)
    assert [(a, b.tz_localize(None) if b.tzinfo else b) for a, b in have] == \
        [(a, b.tz_convert(timezone.utc).tz_localize(None) if b.tzinfo else b) for a, b in want]
