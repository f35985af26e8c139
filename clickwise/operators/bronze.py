"""Bronze layer: row checks, identity hash and lineage columns.

All checks are column expressions evaluated in one projection, so a bronze
pass is a single map stage with no shuffle; rows are never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.events import EVENT_TYPES, record_hash
from clickwise.schemas import EVENT_COLUMNS

PRICE_REASON = "Price should be greater than 0"
EVENT_TYPE_REASON = "Event type should be one of: " + ", ".join(EVENT_TYPES)
# Required fields in the order they are checked; ids count 0 as missing.
REQUIRED_TEXT = ["event_time", "event_type"]
REQUIRED_IDS = ["product_id", "user_id"]
PIPELINE_NAME = "minio_etl"


def value_reason(price: Column | None = None, event_type: Column | None = None) -> Column:
    """First broken value rule: price (NaN or at most 0), then event type
    (not exactly one of the four). Null price or type passes."""
    price = F.col("price") if price is None else price
    event_type = F.col("event_type") if event_type is None else event_type
    return (F.when(price.isNotNull() & (F.isnan(price) | (price <= 0)), F.lit(PRICE_REASON))
            .when(event_type.isNotNull() & ~event_type.isin(*EVENT_TYPES),
                  F.lit(EVENT_TYPE_REASON)))


def required_reason() -> Column:
    """``Missing <field>`` for the first of time, type, product, user that is
    null, empty or 0; text of spaces only counts as present."""
    expr = None
    for name in REQUIRED_TEXT + REQUIRED_IDS:
        c = F.col(name)
        missing = c.isNull() | (c == (F.lit("") if name in REQUIRED_TEXT else F.lit(0)))
        reason = F.lit(f"Missing {name}")
        expr = F.when(missing, reason) if expr is None else expr.when(missing, reason)
    return expr


def check_event_values(events: DataFrame) -> DataFrame:
    """Every input row with ``reason`` from the value rules (null when fine)."""
    return events.select(*EVENT_COLUMNS, value_reason().alias("reason"))


def required_field_check(events: DataFrame) -> DataFrame:
    """Every input row with the first missing required field and ``valid``."""
    reason = required_reason()
    return events.select("event_time", "event_type", "product_id", "user_id",
                         reason.alias("reason"), reason.isNull().alias("valid"))


def with_reject_reason(events: DataFrame) -> DataFrame:
    """Add ``reason``: the value rules first, then the required fields."""
    return events.withColumn("reason", F.coalesce(value_reason(), required_reason()))


def bronze_rows(events: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Accepted rows with ``record_hash`` and lineage columns.

    A row is accepted when neither the value rules nor the required-field
    check give a reason. Repeated rows are kept; deduplication is silver's.
    """
    processed_at = F.current_timestamp() if processed_at is None else processed_at
    return (with_reject_reason(events)
            .filter(F.col("reason").isNull())
            .select(*EVENT_COLUMNS,
                    record_hash().alias("record_hash"),
                    F.lit(PIPELINE_NAME).alias("processing_pipeline"),
                    F.lit(True).alias("valid"),
                    processed_at.alias("processed_date")))
