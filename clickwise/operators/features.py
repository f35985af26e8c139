"""Purchase-model features: rows, history, latest snapshot, lookups.

Feature rows come from validated event payloads. The latest-value snapshot
and point-in-time lookups are aggregations over keys with map-side partial
aggregation (a struct ``min`` encodes every tie rule), and the as-of join
splits each key's history by day so no single user-product pair has to be
sorted in one task for its whole lifetime.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.events import feature_category_levels, purchase_label
from clickwise.functions.timeparse import parse_feature_time, weekday_sunday_zero
from clickwise.schemas import FEATURE_COLUMNS, ONLINE_FEATURES

FEATURE_TTL_SECONDS = 24 * 3600
KEYS = ["user_id", "product_id"]
TEXT_FIELDS = ["event_time", "event_type", "category_code", "brand", "user_session"]


def parse_times(events: DataFrame) -> DataFrame:
    """Rows whose time passes the strict feature parse, with ``event_timestamp``."""
    return (events.withColumn("event_timestamp", parse_feature_time(F.col("event_time")))
            .filter(F.col("event_timestamp").isNotNull()))


def session_counts(rows: DataFrame) -> DataFrame:
    """Rows with ``activity_count``: the number of rows of the same session.

    Counting is a partial aggregation followed by an equi-join back, so a
    hot session is pre-counted per partition and its join partition can be
    split by adaptive execution; a window would sort the whole session in
    one task.
    """
    counts = rows.groupBy("user_session").agg(F.count(F.lit(1)).alias("activity_count"))
    return rows.join(counts, "user_session", "left")


def feature_rows(events: DataFrame) -> DataFrame:
    """Feature rows from typed event rows, all rows forming one batch.

    Order of steps: strict time parse (failures dropped); session count;
    null price 0 and null text ''; categories split once; weekday and label;
    then keep rows with non-blank brand, both levels and session, ids above
    0, price at least 0 and a positive count. Rows removed by that last
    filter still count towards their session, but a blank or null session
    can never pass it, so such rows are dropped before counting, which keeps
    the null session out of the shuffle.
    """
    timed = parse_times(events).filter(F.trim(F.col("user_session")) != F.lit(""))
    counted = session_counts(timed)
    filled = counted.fillna(0.0, subset=["price"]).fillna("", subset=TEXT_FIELDS)
    level1, level2 = feature_category_levels(F.col("category_code"))
    shaped = filled.select(
        "event_timestamp",
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        "user_session",
        F.col("price").cast("double").alias("price"),
        "brand",
        level1.alias("category_code_level1"),
        level2.alias("category_code_level2"),
        weekday_sunday_zero(F.col("event_timestamp")).alias("event_weekday"),
        F.col("activity_count").cast("bigint").alias("activity_count"),
        purchase_label(F.col("event_type")).alias("is_purchased"))
    not_blank = [F.trim(F.col(c)) != F.lit("") for c in
                 ("brand", "category_code_level1", "category_code_level2", "user_session")]
    keep = (not_blank[0] & not_blank[1] & not_blank[2] & not_blank[3]
            & (F.col("user_id") > 0) & (F.col("product_id") > 0)
            & (F.col("price") >= 0) & (F.col("activity_count") > 0)
            & F.col("event_weekday").between(0, 6))
    return shaped.filter(F.coalesce(keep, F.lit(False))).select(*FEATURE_COLUMNS)


def recency_rank() -> Column:
    """Struct whose ``min`` is the current row of a key: latest time, then
    purchase, larger count, smaller price, then session, brand and both
    levels ascending by code point."""
    return F.struct(
        (-F.unix_micros("event_timestamp")).alias("r0"),
        (-F.col("is_purchased")).alias("r1"),
        (-F.col("activity_count")).alias("r2"),
        F.col("price").alias("r3"),
        F.col("user_session").alias("r4"),
        F.col("brand").alias("r5"),
        F.col("category_code_level1").alias("r6"),
        F.col("category_code_level2").alias("r7"),
        F.col("event_weekday").alias("r8"))


def ranked(history: DataFrame) -> Column:
    """A feature row as a struct; the least one of a key is its current row."""
    payload = [F.col(c) for c in FEATURE_COLUMNS if c not in KEYS]
    return F.struct(recency_rank().alias("rank"), *payload)


def latest_features(history: DataFrame) -> DataFrame:
    """One current feature row per (user_id, product_id)."""
    best = history.groupBy(*KEYS).agg(F.min(ranked(history)).alias("b"))
    return best.select(*KEYS, *[F.col(f"b.{c}").alias(c) for c in FEATURE_COLUMNS
                                if c not in KEYS])


def merge_into_snapshot(snapshot: DataFrame | None, history: DataFrame,
                        start: str, end: str) -> DataFrame:
    """Snapshot after merging history rows with ``start <= time < end``."""
    in_range = history.filter((F.col("event_timestamp") >= F.to_timestamp(F.lit(start)))
                              & (F.col("event_timestamp") < F.to_timestamp(F.lit(end))))
    rows = in_range.select(*FEATURE_COLUMNS)
    if snapshot is not None:
        rows = snapshot.select(*FEATURE_COLUMNS).unionByName(rows)
    return latest_features(rows)


def lookup_features(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The seven online features of each request's (user, product) pair;
    requests without a match (or with a null id) get nulls."""
    feats = snapshot.select(*KEYS, *ONLINE_FEATURES)
    return (requests.select("request_id", *KEYS)
            .join(feats, KEYS, "left")
            .select("request_id", *KEYS, *ONLINE_FEATURES))


AS_OF_FEATURES = ["activity_count", "event_weekday", "is_purchased", "brand", "price",
                  "category_code_level1", "category_code_level2"]


def features_as_of(requests: DataFrame, history: DataFrame,
                   ttl_seconds: int = FEATURE_TTL_SECONDS) -> DataFrame:
    """Newest history row at or before each request time, within the TTL.

    With a TTL of at most one day the answer lies on the request's UTC day
    or the day before. Same-day candidates come from a running ``min`` over
    history and request rows of one (user, product, day) partition ordered
    by time (history first on ties); the previous day contributes its best
    row through an equi-join. A future row is never returned.
    """
    if ttl_seconds > FEATURE_TTL_SECONDS:
        raise ValueError("the day split supports a time to live of at most one day")
    best = ranked(history)
    hist = history.select(*KEYS, F.to_date("event_timestamp").alias("day"),
                          F.col("event_timestamp").alias("t"), F.lit(0).alias("kind"),
                          F.lit(None).cast("bigint").alias("request_id"), best.alias("best"))
    reqs = requests.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    req_rows = reqs.select(*KEYS, F.to_date("request_time").alias("day"),
                           F.col("request_time").alias("t"), F.lit(1).alias("kind"),
                           "request_id", F.lit(None).cast(hist.schema["best"].dataType).alias("best"))
    w = (Window.partitionBy(*KEYS, "day").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = (hist.unionByName(req_rows)
                .withColumn("same_day", F.min("best").over(w))
                .filter(F.col("kind") == 1)
                .select("request_id", *KEYS, "day", "t", "same_day"))
    day_best = (hist.groupBy(*KEYS, "day").agg(F.min("best").alias("prev_day"))
                .withColumn("day", F.date_add("day", 1)))
    matched = (same_day.join(day_best, [*KEYS, "day"], "left")
               .select("request_id", "t", F.coalesce("same_day", "prev_day").alias("m")))
    in_ttl = (F.unix_micros("t") - F.unix_micros(F.col("m.event_timestamp"))) <= F.lit(
        ttl_seconds * 1_000_000)
    picked = matched.select("request_id", F.when(in_ttl, F.col("m")).alias("m"))
    return (requests.select("request_id").join(picked, "request_id", "left")
            .select("request_id", F.col("m.event_timestamp").alias("feature_time"),
                    *[F.col(f"m.{c}").alias(c) for c in AS_OF_FEATURES]))


def training_set(history: DataFrame) -> DataFrame:
    """The six model features and the label, one row per history row."""
    return history.select("brand", F.col("price").cast("double").alias("price"),
                          "event_weekday", "category_code_level1", "category_code_level2",
                          "activity_count", "is_purchased")
