"""Warehouse jobs against their DuckDB statements at sf0.01."""

import pytest

from clickwise.plans import warehouse as wh
from oracle import assert_same

CASES = [
    (wh.check_event_values, wh.CHECK_EVENT_VALUES_SQL),
    (wh.required_field_check, wh.REQUIRED_FIELD_CHECK_SQL),
    (wh.record_hash, wh.RECORD_HASH_ROWS_SQL),
    (wh.price_tiers, wh.PRICE_TIER_SQL),
    (wh.category_levels, wh.CATEGORY_LEVELS_SQL),
    (wh.feature_categories, wh.FEATURE_CATEGORIES_SQL),
    (wh.time_parts, wh.TIME_PARTS_SQL),
    (wh.validation_metrics, wh.VALIDATION_METRICS_SQL),
    (wh.column_profile, wh.COLUMN_PROFILE_SQL),
    (wh.dedupe_events, wh.DEDUPE_EVENTS_SQL),
    (wh.session_metrics, wh.SESSION_METRICS_SQL),
    (wh.silver_rows, wh.SILVER_SQL),
    (wh.transform_metrics, wh.TRANSFORM_METRICS_SQL),
    (wh.dim_user, wh.DIM_USER_SQL),
    (wh.dim_product, wh.DIM_PRODUCT_SQL),
    (wh.dim_category, wh.DIM_CATEGORY_SQL),
    (wh.dim_date, wh.DIM_DATE_SQL),
    (wh.build_fact_events, wh.FACT_EVENTS_SQL),
    (wh.star_join_events, wh.STAR_JOIN_SQL),
    (wh.user_session_summary, wh.USER_SESSION_SUMMARY_SQL),
    (wh.category_performance, wh.CATEGORY_PERFORMANCE_SQL),
    (wh.row_count_gate, wh.ROW_COUNT_GATE_SQL),
    (wh.batch_run_alerts, wh.BATCH_RUN_ALERTS_SQL),
    (wh.orphan_facts, wh.ORPHAN_FACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_bronze_counts_add_up(spark, sf001, scratch):
    stored = wh.bronze_validation(spark, sf001, out_dir=scratch)
    metrics = spark.read.parquet(f"{scratch}/validation_metrics")
    total = wh.raw_events(spark, sf001).count()
    assert metrics.agg({"rows": "sum"}).first()[0] == total
    accepted = metrics.filter("reason is null").first()["rows"]
    assert stored.count() == accepted
    gate = spark.read.parquet(f"{scratch}/row_count_gate").first()
    assert gate["stage"] == "raw" and gate["passed"]


def test_gold_load_is_idempotent(spark, sf001, scratch):
    first = wh.gold_star_load(spark, sf001, out_dir=scratch)
    n = first.count()
    again = wh.gold_star_load(spark, sf001, out_dir=scratch)
    assert again.count() == n
    assert again.select("record_hash").distinct().count() == n
    spark.sql("select count(*) from category_performance").first()


def test_insert_if_absent_keeps_stored_rows(spark, sf001, scratch):
    table = wh.insert_if_absent_load(spark, sf001, out_dir=scratch)
    facts = wh.build_fact_events(spark, sf001)
    assert table.count() == facts.count()
    assert table.select("record_hash").distinct().count() == table.count()


def test_approx_users_within_bounds(spark, sf001):
    from pyspark.sql import functions as F
    star = wh.star_rows(spark, sf001)
    exact = star.groupBy("event_date", "category_l1").agg(
        F.countDistinct("user_id").alias("exact"))
    approx = wh.category_unique_users_approx(spark, sf001)
    cond = [approx["event_date"].eqNullSafe(exact["event_date"]),
            approx["category_l1"].eqNullSafe(exact["category_l1"])]
    joined = approx.join(exact, cond, "full").collect()
    assert len(joined) == exact.count() == approx.count()
    ok = 0
    for r in joined:
        err = abs(r["approx_users"] - r["exact"])
        assert err <= max(0.10 * r["exact"], 3)
        ok += err <= 0.05 * r["exact"]
    assert ok >= 0.95 * len(joined)
