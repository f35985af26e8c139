"""Results stay exact when one key holds a large share of the rows."""

from collections import Counter

from pyspark.sql import functions as F

from clickwise.operators import bronze, features, silver
from clickwise.schemas import EVENT_SCHEMA


def skewed_events(spark, n=3000):
    # Made-up events for the test: a third in one hot session, a third exact
    # copies of one event, the rest spread out, plus rows without a session.
    rows = []
    for i in range(n):
        t = f"2025-11-04 10:{i // 60 % 60:02d}:{i % 60:02d} UTC"
        if i % 3 == 0:
            rows.append((t, "view", 100 + i % 7, 1, "a.b", "acme", 5.0, 7, "hot"))
        elif i % 3 == 1:
            rows.append(("2025-11-04 09:00:00 UTC", "cart", 9, 1, "a.b", "acme", 9.0, 8, "copy"))
        else:
            session = None if i % 5 == 0 else f"s{i}"
            rows.append((t, "purchase", 200 + i, 2, "c.d", "b", 1.0, 9 + i, session))
    return spark.createDataFrame(rows, EVENT_SCHEMA), rows


def test_dedupe_and_sessions_under_skew(spark):
    df, rows = skewed_events(spark)
    deduped = silver.dedupe_events(bronze.bronze_rows(df))
    keys = Counter((r[2], r[0], r[7]) for r in rows)
    assert deduped.count() == len(keys)
    metrics = {r["user_session"]: r["events_in_session"]
               for r in silver.session_metrics(silver.add_time_parts(deduped)).collect()}
    assert metrics["copy"] == 1
    assert metrics["hot"] == len({(r[2], r[0]) for r in rows if r[8] == "hot"})
    assert None not in metrics


def test_activity_counts_under_skew(spark):
    df, rows = skewed_events(spark)
    got = features.feature_rows(df)
    sessions = Counter(r[8] for r in rows)
    counts = {r["user_session"]: r["activity_count"]
              for r in got.select("user_session", "activity_count").distinct().collect()}
    for session, count in counts.items():
        assert count == sessions[session]
    assert got.count() == sum(1 for r in rows if r[8] is not None)
    assert got.filter(F.col("user_session") == "hot").count() == sessions["hot"]
