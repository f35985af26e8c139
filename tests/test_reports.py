"""Reports against plain Python on small made-up rows."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from clickwise.operators.ranks import lowest_covering
from clickwise.plans import reports

START = datetime(2025, 11, 3)


def after(seconds):
    return START + timedelta(seconds=seconds)


def test_lowest_covering_values_are_exact(spark):
    rng = random.Random(6)
    groups = {"few": [5], "equal": [7] * 50, "wide": [rng.randrange(-2**45, 2**45) for _ in range(999)],
              "close": [10**11 + rng.randrange(50) for _ in range(1000)], "signs": [-3, -2, -1, 0, 0, 1, None]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    for share in ((1, 2), (95, 100), (99, 100), (1, 1)):
        found = {r.g: r.v for r in lowest_covering(rows, ["g"], "v", share).collect()}
        for g, values in groups.items():
            known = sorted(v for v in values if v is not None)
            assert found[g] == known[math.ceil(len(known) * share[0] / share[1]) - 1], (g, share)


def test_price_runs_have_no_gaps_and_return_to_earlier_prices(spark):
    prices = [(1, 0, 10.0), (1, 5, 10.0), (1, 9, 12.004), (1, 9, 15.0), (1, 12, 10.0), (1, 13, 1e12), (1, 14, float("nan")), (2, 3, 1.005), (1, None, 99.0), (2, 3, 1.005)]
    silver = spark.createDataFrame([(p, None if t is None else after(t), x) for p, t, x in prices], "product_id long, event_timestamp timestamp, price double")
    found = sorted(tuple(r) for r in reports.price_runs(silver).collect())
    assert [(p, float(x), (f - START).seconds, u and (u - START).seconds, n) for p, x, f, u, n in sorted(found, key=lambda r: (r[0], r[2]))] == [
        (1, 10.0, 0, 9, 2), (1, 12.0, 9, 12, 2), (1, 10.0, 12, None, 1), (2, 1.01, 3, None, 2)]
    assert all(isinstance(r[1], Decimal) for r in found)


def test_cart_outcomes(spark):
    rng = random.Random(7)
    kinds = ["cart", "purchase", "remove_from_cart", "view"]
    facts = [(rng.randrange(3), rng.choice(["s", "S", None]), rng.randrange(12), rng.choice(kinds), rng.choice([None, *map(after, range(9))])) for _ in range(300)]
    want = {}
    for key in {f[:3] for f in facts if f[1]}:
        times = {k: sorted(f[4] for f in facts if f[:3] == key and f[3] == k and f[4]) for k in kinds}
        if not times["cart"]:
            continue
        first, last = times["cart"][0], times["cart"][-1]
        bought, removed = [t for t in times["purchase"] if t >= first], [t for t in times["remove_from_cart"] if t >= last]
        want[key] = (first, "purchased", bought[0]) if bought else (first, "removed", removed[-1]) if removed else (first, "abandoned", None)
    rows = spark.createDataFrame(facts, "user_id long, user_session string, product_id long, event_type string, event_timestamp timestamp")
    assert {tuple(r[:3]): tuple(r[3:]) for r in reports.outcomes_of_carts(rows).collect()} == want
    assert {w[1] for w in want.values()} == {"purchased", "removed", "abandoned"}


def test_calls_between_services(spark):
    rng = random.Random(8)
    spans = [(f"s{k}", f"t{k % 3}", f"s{rng.choice([k - 3, k - 1, 0, 10**6])}" if k > 9 else None, rng.choice("abA"), after(k * 40), k, rng.choice(["OK", "ERROR"])) for k in range(600)]
    spans += [(f"h{k}", "t0", "s0", "z", after(k), k, "OK") for k in range(900)]  # one parent with most of the children
    by_id = {(s[1], s[0]): s for s in spans}
    want = sorted((by_id[s[1], s[2]][3], s[3], s[5], s[6] == "ERROR") for s in spans if (s[1], s[2]) in by_id and by_id[s[1], s[2]][3] != s[3])
    rows = spark.createDataFrame(spans, "span_id string, trace_id string, parent_span_id string, service_name string, start_time timestamp, duration_ns long, status_code string")
    assert sorted((r.caller, r.callee, r.duration_ns, r.error) for r in reports.calls_between(rows).collect()) == want


def test_write_lags(spark):
    rng = random.Random(9)
    rows = [(after(k), after(k + rng.choice([-2, 0, 1, 2, 3600, 90_000]))) for k in range(500)]
    found = {r.write_hour: r for r in reports.write_lags(spark.createDataFrame(rows, "event_timestamp timestamp, created_timestamp timestamp")).collect()}
    hours = {}
    for event, written in rows:
        hours.setdefault(written.replace(minute=0, second=0), []).append((written - event).total_seconds())
    assert set(found) == set(hours)
    for hour, lags in hours.items():
        lags.sort()
        want = (len(lags), lags[0], sum(lags) / len(lags), lags[-1], lags[math.ceil(len(lags) / 2) - 1], lags[math.ceil(len(lags) * 0.95) - 1], sum(x > 86_400 for x in lags))
        assert all(math.isclose(a, b) for a, b in zip(found[hour][1:], want))
