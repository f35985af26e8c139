"""Feature rows, snapshot and point-in-time lookups against brute force."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from clickwise.functions import timeparse
from clickwise.operators import features
from clickwise.plans import features as fp
from clickwise.schemas import EVENT_SCHEMA
from clickwise.streaming import features as fstream


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_feature_rules(spark):
    # Made-up events for the test.
    rows = [
        ("2025-11-04 10:00:00 UTC", "view", 1, 7, "a.b.c", "acme", 10.0, 5, "s1"),
        ("2025-11-04 10:01:00 UTC", "Purchase", 1, 7, "a.b", "acme", None, 5, "s1"),
        ("2025-11-04 10:02:00 UTC", "view", 1, 7, "a.b", None, 3.0, 5, "s1"),
        ("2025-11-04 10:03:00", "view", 2, 7, "a", "x", 1.0, 5, "s2"),
        ("2025-11-04 10:04:00 UTC", "view", 2, 7, "null.x", "x", 1.0, 5, "s3"),
        ("2025-11-04T10:05:00Z", "view", 2, 7, "a.b", "x", 1.0, 5, "s3"),
        ("2025-11-31 10:05:00 UTC", "view", 2, 7, "a.b", "x", 1.0, 5, "s3"),
        ("2025-11-04 10:06:00 UTC", "view", 0, 7, "a.b", "x", 1.0, 5, "s4"),
        ("2025-11-04 10:07:00 UTC", "view", 3, 7, "a.b", "x", 1.0, 5, None),
    ]
    out = features.feature_rows(events(spark, rows)).orderBy("event_timestamp").collect()
    assert [(r["user_session"], r["activity_count"]) for r in out] == [("s1", 3), ("s1", 3)]
    first, second = out
    assert (first["category_code_level1"], first["category_code_level2"]) == ("a", "b.c")
    assert first["event_weekday"] == 2 and first["is_purchased"] == 0
    assert second["is_purchased"] == 1 and second["price"] == 0.0


def _rank(df):
    return df.assign(r0=-df.event_timestamp.astype("int64"), r1=-df.is_purchased,
                     r2=-df.activity_count).sort_values(
        ["r0", "r1", "r2", "price", "user_session", "brand", "category_code_level1",
         "category_code_level2"])


def test_latest_features_brute_force(spark, sf001):
    history = fp.feature_rows(spark, sf001)
    pdf = history.toPandas()
    want = _rank(pdf).groupby(["user_id", "product_id"]).head(1)
    got = fp.latest_features(spark, sf001).toPandas()
    assert len(got) == len(want)
    merged = got.merge(want, on=["user_id", "product_id"], suffixes=("", "_w"))
    for c in ["event_timestamp", "price", "brand", "activity_count", "is_purchased"]:
        assert (merged[c] == merged[c + "_w"]).all(), c


def test_features_as_of_brute_force(spark, sf001):
    history = fp.feature_rows(spark, sf001).toPandas()
    requests = fp.score_requests(spark, sf001).toPandas()
    got = fp.features_as_of(spark, sf001).toPandas().set_index("request_id")
    assert len(got) == len(requests)
    ttl = pd.Timedelta(days=1)
    by_key = {k: _rank(g) for k, g in history.groupby(["user_id", "product_id"])}
    for r in requests.itertuples():
        cand = by_key.get((r.user_id, r.product_id))
        row = got.loc[r.request_id]
        t = pd.Timestamp(r.request_time).tz_localize(None) if pd.Timestamp(
            r.request_time).tzinfo else pd.Timestamp(r.request_time)
        best = None
        if cand is not None:
            ok = cand[cand.event_timestamp <= t]
            if len(ok):
                best = ok.iloc[0]
                if t - best.event_timestamp > ttl:
                    best = None
        if best is None:
            assert pd.isna(row["feature_time"]), r
        else:
            assert row["feature_time"] == best.event_timestamp
            assert row["activity_count"] == best.activity_count


def test_lookup_keeps_every_request(spark, sf001):
    got = fp.lookup_features(spark, sf001)
    assert got.count() == fp.score_requests(spark, sf001).count()
    assert got.filter("user_id is null and brand is not null").count() == 0


def test_stream_equals_batch(spark, sf001, scratch):
    streamed = fp.feature_stream_ingest(spark, sf001, out_dir=scratch)
    batch = fp.feature_rows(spark, sf001)
    assert streamed.filter("created_timestamp is null").count() == 0
    assert streamed.drop("created_timestamp").exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.drop("created_timestamp")).count() == 0
    online = fstream.online_snapshot(spark, f"{scratch}/online")
    assert online.exceptAll(fp.latest_features(spark, sf001)).count() == 0


def test_history_append_is_replay_safe(spark, sf001, scratch):
    path = f"{scratch}/history"
    rows = fp.feature_rows(spark, sf001)
    n = rows.count()
    fp.append_history(rows, path, "7")
    again = fp.append_history(rows, path, "7")
    assert again.count() == n
    both = fp.append_history(rows, path, "8")
    assert both.count() == 2 * n


def test_backfill_shares_the_history_with_other_batches(spark, sf0001, scratch):
    path = f"{scratch}/history"
    stored = fp.append_feature_history(spark, sf0001, path).count()
    filled = fp.feature_backfill(spark, sf0001, path).count()
    assert fp.feature_backfill(spark, sf0001, path).count() == filled > 0
    assert fp.append_feature_history(spark, sf0001, path).count() == stored + filled


def test_time_text_must_end_where_the_time_does(spark):
    texts = ["2024-01-02 03:04:05", "2024-01-02 03:04:05\n", "2024-01-02T03:04:05Z\n", "2024-01-02T03:04:05.123456789012Z"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").orderBy("k")
    found = rows.select(timeparse.parse_event_time(F.col("t")).cast("string"), timeparse.parse_feature_time(F.col("t")).cast("string"),
                        timeparse.parse_change_time(F.col("t")).cast("string")).collect()
    plain = "2024-01-02 03:04:05"
    assert [tuple(r) for r in found] == [(plain, plain, None), (None,) * 3, (None,) * 3, (plain, None, f"{plain}.123456")]


def test_materialization_is_stable(spark, sf001, scratch):
    root = f"{scratch}/snapshot"
    first = fp.feature_materialization(spark, sf001, snapshot_root=root)
    second = fp.feature_materialization(spark, sf001, snapshot_root=root)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    history = fp.feature_rows(spark, sf001)
    cut = history.filter("event_timestamp < timestamp'2025-11-20 00:00:00'")
    assert first.exceptAll(features.latest_features(cut)).count() == 0


def test_session_windows_brute_force(spark):
    # Made-up session events for the test.
    base = dt.datetime(2025, 11, 1)
    hours = [0, 5, 29, 53.5, 54, 100]  # 29 is exactly 24h after 5
    rows = [("s", base + dt.timedelta(hours=h)) for h in hours] + [(None, base)]
    df = spark.createDataFrame(rows, "user_session string, event_timestamp timestamp")
    got = sorted((r["session_start"], r["session_end"], r["events"])
                 for r in fstream.session_windows(df).collect())

    def h(x):
        return base + dt.timedelta(hours=x)

    assert got == [(h(0), h(53), 3), (h(53.5), h(78), 2), (h(100), h(124), 1)]


def test_session_stream_emits_after_watermark(spark, scratch):
    import os
    # Made-up session events for the test.
    src = os.path.join(scratch, "src")
    base = dt.datetime(2025, 11, 1)
    spark.createDataFrame([("s", base), ("s", base + dt.timedelta(hours=1))],
                          "user_session string, event_timestamp timestamp").write.parquet(src + "/a")
    schema = "user_session string, event_timestamp timestamp"
    stream = spark.readStream.schema(schema).parquet(src + "/*")
    fstream.start_session_activity(stream, f"{scratch}/out", f"{scratch}/cp", "1 minute").awaitTermination()
    # A later event moves the watermark past the first window's end.
    spark.createDataFrame([("t", base + dt.timedelta(days=3))], schema).write.parquet(src + "/b")
    stream = spark.readStream.schema(schema).parquet(src + "/*")
    fstream.start_session_activity(stream, f"{scratch}/out", f"{scratch}/cp", "1 minute").awaitTermination()
    stream = spark.readStream.schema(schema).parquet(src + "/*")
    fstream.start_session_activity(stream, f"{scratch}/out", f"{scratch}/cp", "1 minute").awaitTermination()
    out = spark.read.parquet(f"{scratch}/out").collect()
    assert [(r["user_session"], r["events"]) for r in out] == [("s", 2)]


def test_session_activity_count_brute_force(spark, sf001):
    got = fp.session_activity_count(spark, sf001).toPandas()
    rows = fp.feature_time_parse(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/shop_events.parquet").select("event_time", "user_session")
    assert len(got) == rows.count()
    sessions = features.parse_times(raw).toPandas()
    counts = sessions["user_session"].value_counts(dropna=False).to_dict()
    null_count = int(sessions["user_session"].isna().sum())
    for r in got.itertuples():
        want = null_count if r.user_session is None else counts[r.user_session]
        assert r.activity_count == want


def test_time_and_label_queries_match_sql(spark, sf001):
    from oracle import assert_same
    assert_same(fp.feature_time_parse(spark, sf001), sf001, fp.FEATURE_TIME_PARSE_SQL)
    assert_same(fp.weekday_label(spark, sf001), sf001, fp.WEEKDAY_LABEL_SQL)
    assert_same(fp.session_activity_count(spark, sf001), sf001, fp.SESSION_ACTIVITY_COUNT_SQL)


def test_session_stream_equals_batch_windows(spark, sf001, scratch):
    streamed = fp.session_activity_stream(spark, sf001, out_dir=scratch)
    events = features.parse_times(fp.valid_payloads(spark, sf001))
    batch = fstream.session_windows(events)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_each_session_window_is_emitted_once_and_its_state_freed(spark, sf0001, scratch):
    streamed = fp.session_activity_stream(spark, sf0001, out_dir=scratch)
    assert streamed.count() == streamed.distinct().count() > 0
    left = fstream.open_windows(spark, f"{scratch}/checkpoint").select("user_session").distinct().collect()
    assert [r.user_session for r in left] in ([], [fp.END_OF_INPUT])
