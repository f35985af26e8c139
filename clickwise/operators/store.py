"""The online feature store over time: what it held at any moment.

A feature row has two times: when its event happened, and when it was written.
At a given moment the store holds the rows written by then, and of each user
and product the one with the latest event. Both functions here work on one
hour of a pair at a time and carry over only the best row of each earlier
hour, so a pair with very many rows is shared out over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.features import KEYS, ranked
from clickwise.schemas import FEATURE_COLUMNS

VALUES = [c for c in FEATURE_COLUMNS if c not in KEYS]


def _written(history: DataFrame) -> DataFrame:
    known = history.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return known.select(*KEYS, F.date_trunc("hour", "created_timestamp").alias("hour"), F.col("created_timestamp").alias("time"),
                        ranked(history).alias("best"))


def _best_before(hours: DataFrame) -> DataFrame:
    """``earlier`` for each pair and hour: the best row of all hours before (``hours``: keys, hour, best)."""
    before = Window.partitionBy(*KEYS).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return hours.groupBy(*KEYS, "hour").agg(F.min("best").alias("best")).select(*KEYS, "hour", F.min("best").over(before).alias("earlier"))


def changes_of_store(history: DataFrame) -> DataFrame:
    """The rows of ``history`` that became current when they were written, with their ``created_timestamp``.

    All others never show in the store: late rows, repeated ones, and those
    written together with a better one.
    """
    rows = _written(history)
    so_far = Window.partitionBy(*KEYS, "hour").orderBy("time", "best").rowsBetween(Window.unboundedPreceding, -1)
    held = rows.withColumn("held", F.min("best").over(so_far)).join(_best_before(rows), [*KEYS, "hour"])
    better = F.coalesce(F.col("best") < F.col("held"), F.lit(True)) & F.coalesce(F.col("best") < F.col("earlier"), F.lit(True))
    return held.where(better).select(*KEYS, *[F.col("best")[c].alias(c) for c in VALUES], F.col("time").alias("created_timestamp"))


def known_at(requests: DataFrame, history: DataFrame) -> DataFrame:
    """``requests`` (request_id, user_id, product_id, request_time) with what the store held then.

    ``history`` may be all rows or only the store's changes. Adds
    ``has_features`` and the feature columns, which are null where the store
    had nothing for the pair or an id is null. Age doesn't matter here.
    """
    rows = _written(history)
    asked = (requests.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
             .select(*KEYS, F.date_trunc("hour", "request_time").alias("hour"), F.col("request_time").alias("time"), "request_id"))
    hours = rows.select(*KEYS, "hour", "best").unionByName(asked.select(*KEYS, "hour"), allowMissingColumns=True)
    so_far = Window.partitionBy(*KEYS, "hour").orderBy("time", F.col("request_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    held = (rows.unionByName(asked, allowMissingColumns=True).withColumn("held", F.min("best").over(so_far))
            .where("request_id is not null").join(_best_before(hours), [*KEYS, "hour"])
            .select("request_id", F.least("held", "earlier").alias("held")))
    return requests.join(held, "request_id", "left").select(
        *requests.columns, F.col("held").isNotNull().alias("has_features"), *[F.col("held")[c].alias(c) for c in VALUES])
