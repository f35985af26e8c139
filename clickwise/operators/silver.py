"""Silver layer: deduplication, time parts, tiers, category levels, sessions.

Deduplication and session metrics are hash aggregations with map-side
partial aggregation, so a key that holds a large share of rows (a crawler's
sessions, many copies of one event) is combined before the shuffle instead
of being sorted in one task. Per-row session metrics are attached with an
equi-join whose skewed partitions adaptive execution splits at run time;
rows without a session skip the join key space entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.events import HASH_COLUMNS, category_level, price_tier, record_hash
from clickwise.functions.timeparse import day_name, parse_event_time

DEDUPE_ORDER = ["event_type", "price", "category_id", "category_code", "brand",
                "user_session"]
DEDUPE_COLUMNS = ["record_hash", "event_time", "product_id", "user_id", "event_type",
                  "price", "category_id", "category_code", "brand", "user_session"]
SESSION_METRICS = ["events_in_session", "session_start", "session_end", "avg_price",
                   "min_price", "max_price"]
SILVER_COLUMNS = ["record_hash", "event_time", "event_type", "product_id", "category_id",
                  "category_code", "brand", "price", "user_id", "user_session",
                  "event_timestamp", "event_date", "event_hour", "day_of_week", "price_tier",
                  "category_l1", "category_l2", "category_l3", *SESSION_METRICS]


def first_per_key(df: DataFrame, keys: list[str], order: list[str],
                  columns: list[str]) -> DataFrame:
    """One row per ``keys``: the smallest by the columns ``order``, ascending
    with nulls last (a struct ``min``).

    ``min`` over a struct is an ordinary aggregate, so Spark combines each
    partition before shuffling; a hot key never gathers its rows in one task.
    The struct holds each column once, as rows are sorted and shuffled with it.
    """
    rest = [c for c in columns if c not in [*keys, *order]]
    ranked = [part for c in order for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    best = F.min(F.struct(*ranked, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*[c if c in keys else f"_best.{c}" for c in columns])


def first_events(bronze: DataFrame) -> DataFrame:
    """The first row of each event, without its ``record_hash``.

    Rows are grouped by the columns that the hash is made of. These are shorter
    than the hash, and rows of a product that stay together compress well.
    """
    return first_per_key(bronze, HASH_COLUMNS, DEDUPE_ORDER, DEDUPE_COLUMNS[1:])


def dedupe_events(bronze: DataFrame) -> DataFrame:
    """Keep the first row per ``record_hash``.

    Order: event type, price, category id, code, brand and session, ascending
    with nulls last; text compares by code point. The time is part of the hash.
    """
    return first_events(bronze).withColumn("record_hash", record_hash()).select(*DEDUPE_COLUMNS)


def add_time_parts(df: DataFrame, source: str = "event_time") -> DataFrame:
    """Parsed UTC ``event_timestamp`` (whole seconds) with date, hour and day
    name; all null when the text does not parse."""
    ts = parse_event_time(F.col(source))
    return (df.withColumn("event_timestamp", ts)
              .withColumn("event_date", F.to_date("event_timestamp"))
              .withColumn("event_hour", F.hour("event_timestamp").cast("int"))
              .withColumn("day_of_week", day_name(F.col("event_timestamp"))))


def add_price_tier(df: DataFrame) -> DataFrame:
    return df.withColumn("price_tier", price_tier(F.col("price")))


def add_category_levels(df: DataFrame) -> DataFrame:
    code = F.col("category_code")
    return df.withColumns({f"category_l{i}": category_level(code, i) for i in (1, 2, 3)})


def session_metrics(rows: DataFrame) -> DataFrame:
    """Per non-null session: count, first and last time, price statistics.

    ``rows`` must carry ``event_timestamp``. Null times and prices are
    ignored by the aggregates; blank sessions are ordinary groups.
    """
    return (rows.filter(F.col("user_session").isNotNull())
            .groupBy("user_session")
            .agg(F.count(F.lit(1)).cast("int").alias("events_in_session"),
                 F.min("event_timestamp").alias("session_start"),
                 F.max("event_timestamp").alias("session_end"),
                 F.avg("price").alias("avg_price"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price")))


def attach_session_metrics(rows: DataFrame, metrics: DataFrame,
                           row_key: list[str] = HASH_COLUMNS) -> DataFrame:
    """Left-join session metrics onto rows; null sessions get null metrics.

    Rows without a session are keyed by their own unique ``row_key`` with a
    prefix no session can match, so they spread over all partitions instead
    of landing in the single partition of the null key.
    """
    join_key = F.when(F.col("user_session").isNull(),
                      F.concat(F.lit("\u0000"), F.concat_ws("|", *row_key))).otherwise(F.col("user_session"))
    left = rows.withColumn("_session_key", join_key)
    right = metrics.withColumnRenamed("user_session", "_session_key")
    return left.join(right, "_session_key", "left").drop("_session_key")


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Deduplicated rows with time parts, tier, category levels and the
    metrics of their session (computed over these rows only).

    Columns that follow from others, the hash above all, are added after the
    join, so that they aren't shuffled.
    """
    deduped = first_events(bronze)
    joined = attach_session_metrics(deduped, session_metrics(add_time_parts(deduped)))
    enriched = add_category_levels(add_price_tier(add_time_parts(joined)))
    return enriched.withColumn("record_hash", record_hash()).select(*SILVER_COLUMNS)
