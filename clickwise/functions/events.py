"""Column expressions over event fields: identity hash, categories, tiers, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four accepted event types, in the order the error message lists them.
EVENT_TYPES = ["view", "cart", "purchase", "remove_from_cart"]

# Price tier limits: below 50 low, below 250 medium, below 1000 high, else luxury.
TIER_LIMITS = [(50.0, "low"), (250.0, "medium"), (1000.0, "high")]
TOP_TIER = "luxury"

# Columns that identify an event for deduplication, in hash order.
HASH_COLUMNS = ["product_id", "event_time", "user_id"]


def _hash_text(c: Column) -> Column:
    """Text of one hash input: decimal for ids, raw text, ``None`` for null."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def record_hash(*cols: Column) -> Column:
    """Lower-case hex SHA-256 of the given values joined by ``|``.

    With the default key (product id, raw event time, user id) a view and a
    purchase of one product by one user in the same second share a hash.
    """
    if not cols:
        cols = tuple(F.col(c) for c in HASH_COLUMNS)
    return F.sha2(F.concat_ws("|", *[_hash_text(c) for c in cols]), 256)


def event_id_from_hash(hash_hex: Column) -> Column:
    """Signed 64-bit key: the first 16 hex digits read big-endian as two's
    complement. Stable across reloads, unlike a serial number."""
    return F.conv(F.substring(hash_hex, 1, 16), 16, -10).cast("bigint")


def price_tier(price: Column) -> Column:
    """low / medium / high / luxury by price; null or NaN price gives null."""
    expr = F.when(price.isNull() | F.isnan(price), F.lit(None).cast("string"))
    for limit, name in TIER_LIMITS:
        expr = expr.when(price < F.lit(limit), F.lit(name))
    return expr.otherwise(F.lit(TOP_TIER))


def category_level(code: Column, level: int) -> Column:
    """Part ``level`` (1-based) of the dot-separated code, null if absent.

    Empty parts (``a..b``, a blank code) are empty strings; the code is not
    trimmed or case-folded.
    """
    return F.get(F.split(code, r"\.", -1), level - 1)


def feature_category_levels(code: Column) -> tuple[Column, Column]:
    """First level and remainder of the code, split once, without ``null``.

    A null code counts as ``''``; ``a.b.c`` gives (a, b.c), ``a`` gives
    (a, null) and ``null.x`` gives ('', x).
    """
    parts = F.split(F.coalesce(code, F.lit("")), r"\.", 2)
    first = F.regexp_replace(F.get(parts, 0), "null", "")
    rest = F.regexp_replace(F.get(parts, 1), "null", "")
    return first, rest


def purchase_label(event_type: Column) -> Column:
    """1 when the lower-cased type equals ``purchase`` exactly, else 0."""
    return F.when(F.lower(event_type) == F.lit("purchase"), 1).otherwise(0).cast("int")
