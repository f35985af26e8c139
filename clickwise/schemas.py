"""Fixed schemas of the system's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a shop event, in export order.
EVENT_FIELDS = [
    ("event_time", T.StringType()),
    ("event_type", T.StringType()),
    ("product_id", T.LongType()),
    ("category_id", T.LongType()),
    ("category_code", T.StringType()),
    ("brand", T.StringType()),
    ("price", T.DoubleType()),
    ("user_id", T.LongType()),
    ("user_session", T.StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Feature rows of the purchase model, in history order.
FEATURE_COLUMNS = [
    "event_timestamp", "user_id", "product_id", "user_session", "price", "brand",
    "category_code_level1", "category_code_level2", "event_weekday",
    "activity_count", "is_purchased",
]
# The seven online features served for scoring.
ONLINE_FEATURES = [
    "activity_count", "event_weekday", "is_purchased", "brand", "price",
    "category_code_level1", "category_code_level2",
]
# Categorical model features that are vocabulary-encoded.
CATEGORICAL_FEATURES = ["brand", "event_weekday", "category_code_level1",
                        "category_code_level2"]
# Numeric model features, used as they are.
NUMERIC_FEATURES = ["price", "activity_count"]
LABEL = "is_purchased"

FACT_COLUMNS = [
    "event_id", "record_hash", "event_type", "user_id", "product_id", "category_id",
    "event_date", "event_timestamp", "user_session", "events_in_session",
]
FACT_SCHEMA = ("event_id bigint, record_hash string, event_type string, user_id bigint, "
               "product_id bigint, category_id bigint, event_date date, "
               "event_timestamp timestamp, user_session string, events_in_session int")
