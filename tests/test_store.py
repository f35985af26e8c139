"""The online feature store over time, its upkeep by a stream, and requests that look into it."""

import os
import random
from datetime import datetime, timedelta

import pytest

from clickwise.operators.store import changes_of_store, known_at
from clickwise.plans import features, releases
from clickwise.streaming.online import STORED, OnlineStore

START = datetime(2025, 11, 3)
HISTORY = ("event_timestamp timestamp, user_id long, product_id long, user_session string, price double, brand string, "
           "category_code_level1 string, category_code_level2 string, event_weekday int, activity_count long, is_purchased int, created_timestamp timestamp")


@pytest.fixture(scope="module")
def rows():
    """Made-up feature rows of few pairs: late, repeated, written together, or written before they happened."""
    rng = random.Random(4)
    found = []
    for _ in range(400):
        event = START + timedelta(seconds=rng.randrange(4 * 86_400))
        written = event + timedelta(seconds=rng.choice([-5, 2, 2, 3000, 90_000, 200_000]))
        found.append((event, rng.choice([1, 1, 1, 2, None]), rng.choice([7, 8]), rng.choice("ab"), rng.choice([1.0, 2.0, float("nan")]), "b", "c", "d",
                      event.weekday(), rng.randrange(1, 3), rng.randrange(2), written))
    return found + [(*r[:-1], r[-1] + timedelta(hours=rng.choice([0, 30]))) for r in found[:60]]


def rank(row):
    return (-row[0].timestamp(), -row[10], -row[9], row[4] if row[4] == row[4] else 1e9, row[3])


def held(rows, user, product, time):
    known = [r for r in rows if user and product and r[1] == user and r[2] == product and r[-1] <= time]
    return min(known, key=rank, default=None)


@pytest.fixture(scope="module")
def requests(rows):
    rng = random.Random(5)
    times = [START + timedelta(seconds=rng.randrange(6 * 86_400)) for _ in range(300)] + [r[-1] for r in rows[:30]] + [r[0] + timedelta(days=1) for r in rows[:30]]
    return [(k, t, rng.choice([1, 1, 2, 3, None]), rng.choice([7, 8, None]), "s") for k, t in enumerate(times)]


REQUEST = "request_id long, request_time timestamp, user_id long, product_id long, user_session string"


def test_the_store_is_known_at_any_time(spark, rows, requests):
    history = spark.createDataFrame(rows, HISTORY)
    asked = spark.createDataFrame(requests, REQUEST).drop("user_session")
    changes = changes_of_store(history)
    assert 0 < changes.count() < len(rows) / 2
    for source in (history, changes):
        found = {r.request_id: r for r in known_at(asked, source).collect()}
        for k, time, user, product, _ in requests:
            want = held(rows, user, product, time)
            assert found[k].has_features == (want is not None)
            assert want is None or (-found[k].event_timestamp.timestamp(), -found[k].is_purchased, -found[k].activity_count) == rank(want)[:3]


def test_coverage_counts_requests_by_what_they_found(spark, scratch, rows, requests):
    os.makedirs(f"{scratch}/base")
    spark.createDataFrame(rows, HISTORY).write.parquet(f"{scratch}/base/feature_history.parquet")
    spark.createDataFrame(requests, REQUEST).write.parquet(f"{scratch}/base/score_requests.parquet")
    want = {}
    for _, time, user, product, _ in requests:
        row, day = held(rows, user, product, time), timedelta(days=1)
        state = 3 if row is None else 1 if row[0] >= time - day else 2
        late = state > 1 and any(user and r[1] == user and r[2] == product and time - day <= r[0] <= time and r[-1] > time for r in rows)
        counts = want.setdefault(time.date(), [0] * 5)
        counts[0] += 1
        counts[state] += 1
        counts[4] += late
    found = {r[0]: list(r[1:]) for r in releases.online_feature_coverage(spark, f"{scratch}/base").collect()}
    assert found == want and sum(c[4] for c in want.values()) > 0


def test_the_store_is_the_same_in_any_order_and_stays_small(spark, scratch, rows):
    want = {(u, p): held(rows, u, p, START + timedelta(days=99)) for u in (1, 2) for p in (7, 8)}
    for turn in range(2):
        random.Random(turn).shuffle(rows)
        store = OnlineStore(spark, f"{scratch}/{turn}", most_parts=3)
        for k in range(0, len(rows), 46):
            store.add(spark.createDataFrame(rows[k:k + 46], HISTORY))
            assert len(store.state()[1]) <= 3
        store.add(spark.createDataFrame(rows[:46], HISTORY))  # written again after a restart
        found = {(r.user_id, r.product_id): r for r in OnlineStore(spark, f"{scratch}/{turn}").read().collect()}
        assert len(found) == len(want)
        for pair, row in want.items():
            copies = [r[-1] for r in rows if str(r[:-1]) == str(row[:-1])]
            assert found[pair].event_timestamp == row[0] and found[pair].created_timestamp == min(copies)
        assert len(os.listdir(f"{scratch}/{turn}/part")) <= 9


def test_upkeep_returns_each_pair_once_and_goes_on_after_a_restart(spark, sf0001, scratch):
    found = features.online_store_upkeep(spark, sf0001, scratch)
    history = spark.read.parquet(f"{sf0001}/feature_history.parquet")
    assert found.columns and set(found.columns) == set(STORED)
    assert found.count() == history.select("user_id", "product_id").distinct().count()
    assert features.online_store_upkeep(spark, sf0001, scratch).exceptAll(found).isEmpty()
