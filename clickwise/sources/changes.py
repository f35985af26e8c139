"""Change feed of the shop's events table.

Each change carries ``op`` (r snapshot, c create, u update, d delete, null
tombstone), a log position ``change_lsn`` and ``before``/``after`` images.
The current table is the last write per key in log order, computed as a
per-key ``max_by`` on the log position: a partial aggregation, so replaying
changes is idempotent and needs no ordering of the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.timeparse import parse_change_time
from clickwise.schemas import EVENT_COLUMNS

WRITE_OPS = ["c", "r", "u"]
DELETE_OP = "d"
KEY = "event_time"


def unwrap_changes(changes: DataFrame) -> DataFrame:
    """After-images of creates, snapshot reads and updates, with lsn and op."""
    return (changes.filter(F.col("op").isin(*WRITE_OPS) & F.col("after").isNotNull())
            .select("change_lsn", "op", *[F.col(f"after.{c}").alias(c) for c in EVENT_COLUMNS]))


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Unwrapped changes with a parsed time, ids as BIGINT, price floored at 0."""
    rows = unwrap_changes(changes)
    price = F.col("price")
    return rows.select(
        "change_lsn", "op",
        parse_change_time(F.col("event_time")).alias("event_ts"),
        "event_type",
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("category_id").cast("bigint").alias("category_id"),
        "category_code", "brand",
        F.when(price.isNull(), F.lit(None).cast("double"))
         .when(price < 0, F.lit(0.0)).otherwise(price).alias("price"),
        F.col("user_id").cast("bigint").alias("user_id"),
        "user_session")


def change_actions(changes: DataFrame) -> DataFrame:
    """(key, change_lsn, image) per change: an upsert carries the after
    image; a delete with a before image carries a null image; deletes
    without a before image and tombstones do nothing."""
    upserts = (changes.filter(F.col("op").isin(*WRITE_OPS) & F.col("after").isNotNull())
               .select(F.col(f"after.{KEY}").alias("key"), "change_lsn", F.col("after").alias("image")))
    deletes = (changes.filter((F.col("op") == F.lit(DELETE_OP)) & F.col("before").isNotNull())
               .select(F.col(f"before.{KEY}").alias("key"), "change_lsn",
                       F.lit(None).cast(changes.schema["after"].dataType).alias("image")))
    return upserts.unionByName(deletes)


def merge_changes(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Table after applying ``changes`` in log order on top of ``current``.

    ``current`` holds the event columns and ``change_lsn`` of the last
    write per key. Every key keeps the action with the largest log position;
    keys whose last action is a delete disappear. Applying the same changes
    again gives the same table.
    """
    actions = change_actions(changes)
    if current is not None:
        stored = current.select(F.col(KEY).alias("key"), "change_lsn",
                                F.struct(*[F.col(c) for c in EVENT_COLUMNS]).alias("image"))
        actions = stored.unionByName(actions)
    last = actions.groupBy("key").agg(F.max_by(F.struct("change_lsn", "image"),
                                               F.col("change_lsn")).alias("last"))
    return (last.filter(F.col("last.image").isNotNull())
            .select(*[F.col(f"last.image.{c}").alias(c) for c in EVENT_COLUMNS],
                    F.col("last.change_lsn").alias("change_lsn")))
