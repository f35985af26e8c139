"""Gold layer: star schema dimensions, fact rows, joins and analytical views.

Dimensions take the first silver row per key through a struct ``min``
(partial aggregation, no sort of a hot key). The star join broadcasts a
dimension only after counting it against a row bound; larger dimensions are
shuffle-joined and left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.events import event_id_from_hash
from clickwise.operators.silver import first_per_key
from clickwise.schemas import FACT_COLUMNS

# Dimensions with at most this many rows are broadcast to the fact join.
BROADCAST_ROW_LIMIT = 2_000_000

DIMENSION_KEYS = {
    "user": "user_id",
    "product": "product_id",
    "category": "category_id",
    "date": "event_date",
}


def dim_user(silver: DataFrame) -> DataFrame:
    """Distinct users."""
    return silver.select("user_id").distinct()


def dim_product(silver: DataFrame) -> DataFrame:
    """Brand, price (DECIMAL(10,2), half up) and tier of each product's first
    row by time (nulls last), then price, then brand."""
    first = first_per_key(silver, ["product_id"], ["event_timestamp", "price", "brand"],
                          ["product_id", "brand", "price", "price_tier"])
    return first.select("product_id", "brand",
                        F.round(F.col("price"), 2).cast("decimal(10,2)").alias("price"),
                        "price_tier")


def dim_category(silver: DataFrame) -> DataFrame:
    """Code and three levels of each category's first row by time, then code."""
    return first_per_key(silver, ["category_id"], ["event_timestamp", "category_code"],
                         ["category_id", "category_code", "category_l1", "category_l2",
                          "category_l3"])


def dim_date(silver: DataFrame) -> DataFrame:
    """Hour and day name of each date's earliest event (one hour per date)."""
    rows = silver.filter(F.col("event_date").isNotNull())
    first = first_per_key(rows, ["event_date"], ["event_timestamp"],
                          ["event_date", "event_hour", "day_of_week"])
    return first.select("event_date", F.col("event_hour").cast("int"), "day_of_week")


def fact_events(silver: DataFrame) -> DataFrame:
    """One fact row per silver row, keyed by a 64-bit id cut from the hash."""
    return silver.select(event_id_from_hash(F.col("record_hash")).alias("event_id"),
                         *[c for c in FACT_COLUMNS if c != "event_id"])


def build_dimensions(silver: DataFrame) -> dict[str, DataFrame]:
    return {"user": dim_user(silver), "product": dim_product(silver),
            "category": dim_category(silver), "date": dim_date(silver)}


def bounded_broadcast(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``dim`` only if a count shows it within ``limit`` rows.

    Meant for stored dimension tables, whose count is cheap. Above the
    limit the join stays a shuffle join.
    """
    return F.broadcast(dim) if dim.count() <= limit else dim


def star_join(facts: DataFrame, dims: dict[str, DataFrame],
              check_broadcast: bool = True) -> DataFrame:
    """Inner-join facts to user, product, category and date dimensions.

    Adds brand, price (as double), tier, code, levels and day name. Facts
    with a key missing from a dimension, or a null date, drop out.
    """
    prep = bounded_broadcast if check_broadcast else (lambda d: d)
    product = dims["product"].select("product_id", "brand",
                                     F.col("price").cast("double").alias("price"),
                                     "price_tier")
    category = dims["category"].select("category_id", "category_code", "category_l1",
                                       "category_l2", "category_l3")
    date = dims["date"].select("event_date", "day_of_week")
    users = dims["user"].select("user_id")
    joined = (facts.drop("event_id", "events_in_session")
              .join(prep(date), "event_date")
              .join(prep(category), "category_id")
              .join(prep(product), "product_id")
              .join(prep(users), "user_id"))
    return joined.select("record_hash", "event_type", "user_id", "product_id",
                         "category_id", "event_date", "event_timestamp", "user_session",
                         "brand", "price", "price_tier", "category_code", "category_l1",
                         "category_l2", "category_l3", "day_of_week")


def user_session_summary(star: DataFrame) -> DataFrame:
    """Per user and session (null session its own group): all-type event
    count, first and last time, distinct products over all types."""
    return (star.groupBy("user_id", "user_session")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.min("event_timestamp").alias("session_start"),
                 F.max("event_timestamp").alias("session_end"),
                 F.countDistinct("product_id").alias("unique_products_viewed")))


def category_performance(star: DataFrame) -> DataFrame:
    """Per category path: all-type event count, distinct users and the mean
    of each event's product first-seen price."""
    return (star.groupBy("category_l1", "category_l2", "category_l3")
            .agg(F.count(F.lit(1)).alias("view_count"),
                 F.countDistinct("user_id").alias("unique_users"),
                 F.avg("price").alias("avg_price")))


def category_users_approx(star: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day and top-level category: exact events, approximate users.

    HyperLogLog++ sketches merge across partitions, so distinct users cost
    a fixed-size sketch per group instead of a shuffle of (group, user).
    """
    return (star.groupBy("event_date", "category_l1")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def orphan_facts(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per (fact, dimension) whose non-null key has no dimension row.

    Each check is a left anti join on one key; null keys pass. Small
    dimensions are broadcast, so that the facts stay where they are.
    """
    out = None
    for name, key in DIMENSION_KEYS.items():
        keys = bounded_broadcast(dims[name].select(key).distinct())
        broken = (facts.filter(F.col(key).isNotNull())
                  .join(keys, key, "left_anti")
                  .select("record_hash", F.lit(name).alias("dimension"),
                          F.col(key).cast("string").alias("key_value")))
        out = broken if out is None else out.unionByName(broken)
    return out


def insert_if_absent(stored: DataFrame | None, new: DataFrame, keys: list[str],
                     unique: bool = False) -> DataFrame:
    """Rows of ``new`` whose key is absent from ``stored`` (first per key).

    Appending the result to the stored table makes the load idempotent:
    stored rows win conflicts and a repeated load adds nothing. ``unique``
    says that no two rows of ``new`` share a key, which saves a shuffle.
    """
    cols = new.columns
    fresh = new.dropDuplicates(keys) if keys and not unique else new
    if stored is None:
        return fresh
    return fresh.join(stored.select(*keys), keys, "left_anti").select(*cols)


def pack_facts(facts: DataFrame) -> DataFrame:
    """Facts in the form in which they are shuffled best: without the event id,
    and the hash as bytes, which take half the room of its text."""
    return facts.select(F.unhex("record_hash").alias("record_hash"),
                        *[c for c in FACT_COLUMNS if c not in ("event_id", "record_hash")])


def unpack_facts(packed: DataFrame) -> DataFrame:
    """The facts that ``pack_facts`` made shorter."""
    return fact_events(packed.withColumn("record_hash", F.lower(F.hex("record_hash"))))
