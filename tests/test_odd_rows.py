"""Invariants on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from clickwise.plans import features, warehouse
from conftest import data_root


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_reasons_cover_every_row(spark, odd):
    total = warehouse.raw_events(spark, odd).count()
    counts = warehouse.validation_metrics(spark, odd)
    assert counts.agg(F.sum("rows")).first()[0] == total
    accepted = counts.filter("reason is null").agg(F.sum("rows")).first()[0] or 0
    assert warehouse.bronze_rows(spark, odd).count() == accepted


def test_silver_keys_are_unique(spark, odd):
    rows = warehouse.silver_rows(spark, odd)
    assert rows.count() == rows.select("record_hash").distinct().count()
    assert rows.filter("user_session is null and events_in_session is not null").count() == 0


def test_feature_rows_pass_their_filter(spark, odd):
    rows = features.feature_rows(spark, odd)
    bad = rows.filter("trim(brand) = '' or trim(category_code_level1) = '' or "
                      "category_code_level2 is null or trim(user_session) = '' or "
                      "user_id <= 0 or product_id <= 0 or price < 0 or activity_count <= 0")
    assert bad.count() == 0
    latest = features.latest_features(spark, odd)
    assert latest.count() == rows.select("user_id", "product_id").distinct().count()
