"""Change feed: unwrap, normalize and publish, merge."""

import datetime as dt
import json

from pyspark.sql import functions as F

from clickwise.plans import changes as cp
from clickwise.sources import changes as cf
from oracle import assert_same


def test_unwrap_matches_sql(spark, sf001):
    assert_same(cp.unwrap_changes(spark, sf001), sf001, cp.UNWRAP_CHANGES_SQL)


def test_merge_matches_sql_and_is_idempotent(spark, sf001, scratch):
    root = f"{scratch}/table"
    first = cp.change_feed_merge(spark, sf001, table_root=root)
    assert_same(first, sf001, cp.CHANGE_FEED_MERGE_SQL)
    second = cp.change_feed_merge(spark, sf001, table_root=root)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_merge_rules(spark):
    # Made-up change rows for the test.
    ev = "struct<event_time string, event_type string, product_id bigint, category_id bigint, " \
         "category_code string, brand string, price double, user_id bigint, user_session string>"

    def image(key, kind):
        return (key, kind, 1, 2, None, None, 1.0, 3, "s")
    rows = [(1, "r", None, image("k1", "view")), (2, "c", None, image("k2", "view")),
            (3, "u", image("k1", "view"), image("k1", "cart")), (4, "d", image("k2", "view"), None),
            (5, "d", None, None), (6, None, None, None), (7, "c", None, image("k3", "view"))]
    df = spark.createDataFrame(rows, f"change_lsn bigint, op string, before {ev}, after {ev}")
    got = {r["event_time"]: (r["event_type"], r["change_lsn"]) for r in
           cf.merge_changes(None, df).collect()}
    assert got == {"k1": ("cart", 3), "k3": ("view", 7)}


def test_normalize_and_publish(spark, sf001, scratch):
    rows = cp.change_feed_to_events(spark, sf001, out_dir=scratch)
    unwrapped = cp.unwrap_changes(spark, sf001)
    assert rows.count() == unwrapped.count()
    assert rows.filter("price < 0").count() == 0
    joined = rows.join(unwrapped.select("change_lsn", F.col("event_time").alias("t")), "change_lsn")
    digits = joined.filter(F.col("t").rlike("^[0-9]+$")).filter("event_ts is null").count()
    iso = joined.filter(F.col("t").rlike("T.*Z$")).filter("event_ts is null").count()
    assert digits == 0 and iso == 0
    published = spark.read.parquet(f"{scratch}/topic")
    assert published.count() == rows.count()
    sample = json.loads(published.first()["value"])
    assert sample["schema"]["fields"][0]["name"] == "io.debezium.time.ZonedTimestamp"
    again = cp.publish_changes(spark, sf001, scratch)
    assert again.count() == rows.count()


def test_epoch_and_iso_times(spark):
    from clickwise.functions.timeparse import parse_change_time
    df = spark.createDataFrame([("2025-11-01T00:00:00.5Z",), ("1762000000000000",),
                                ("2025-11-01T01:00:00+01:00",), ("bad",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_change_time(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2025, 11, 1, 0, 0, 0, 500000)
    assert got[1] == dt.datetime(2025, 11, 1, 12, 26, 40)
    assert got[2] == dt.datetime(2025, 11, 1, 0, 0)
    assert got[3] is None and got[4] is None


def test_merge_applies_only_new_changes(spark, scratch):
    import os
    from clickwise.plans import changes as plans
    ev = ("struct<event_time string, event_type string, product_id bigint, category_id bigint, "
          "category_code string, brand string, price double, user_id bigint, user_session string>")
    schema = f"change_lsn bigint, op string, commit_time timestamp, before {ev}, after {ev}"
    t = dt.datetime(2025, 11, 6)

    def image(key, kind):
        return (key, kind, 1, 2, None, None, 1.0, 3, "s")

    # Made-up change feed for the test.
    base = os.path.join(scratch, "feed")
    first = [(1, "c", t, None, image("k1", "view")), (2, "c", t, None, image("k2", "view"))]
    spark.createDataFrame(first, schema).write.parquet(f"{base}/event_changes.parquet")
    root = f"{scratch}/table"
    got = {r["event_time"] for r in plans.change_feed_merge(spark, base, table_root=root).collect()}
    assert got == {"k1", "k2"}
    more = [(3, "d", t, image("k1", "view"), None), (4, "u", t, None, image("k2", "cart"))]
    spark.createDataFrame(more, schema).write.mode("append").parquet(f"{base}/event_changes.parquet")
    again = {r["event_time"]: r["event_type"]
             for r in plans.change_feed_merge(spark, base, table_root=root).collect()}
    assert again == {"k2": "cart"}
    same = {r["event_time"]: r["event_type"]
            for r in plans.change_feed_merge(spark, base, table_root=root).collect()}
    assert same == again


def test_normalized_changes_match_sql(spark, sf001, scratch):
    assert_same(cp.change_feed_to_events(spark, sf001, out_dir=scratch), sf001,
                cp.CHANGE_FEED_TO_EVENTS_SQL)


def test_stopped_writes_do_not_block_the_next_version(spark, scratch):
    from clickwise.sources.tables import latest_version, write_version
    root = f"{scratch}/versioned"
    spark.range(9).write.parquet(f"{root}/data/unlisted")  # made up: a write that stopped before it was listed
    assert latest_version(spark, root) is None
    assert write_version(spark.range(1), root, "5").count() == 1
    assert write_version(spark.range(2), root, "7").count() == 2
    last = latest_version(spark, root)
    assert (last["version"], last["mark"]) == (1, "7")
    assert spark.read.parquet(f"{root}/{last['folder']}").count() == 2
