"""Data-quality metrics, gates and run alerts.

Every metric is one aggregation pass (``count_if`` and friends) that Spark
computes partially per partition; only the tiny result rows leave the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Expected row-count ranges per stage: (lower bound, upper bound).
ROW_COUNT_BOUNDS = {"raw": (0, 1_000_000), "gold": (1, 1_000_000)}

# Run alert rules: (message, condition over the run's metrics, nulls read as 0).
RUN_ALERTS = [
    ("High number of invalid records detected!", "invalid_records > valid_records"),
    ("High number of duplicate records detected!", "duplicate_records > 100"),
    ("Low data volume detected!", "total_records < 100"),
    ("Unusually high data volume detected!", "total_records > 1000000"),
    ("Long processing time detected!", "processing_time_s > 3600"),
]
RUN_METRICS = ["total_records", "valid_records", "invalid_records", "duplicate_records",
               "processing_time_s"]


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark SQL type name, table row count, SQL null count.

    One aggregation computes every count; ``stack`` unpivots the single
    result row. NaN and empty strings are values, not nulls.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}")
                      for i, f in enumerate(fields)])
    pairs = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', _n{i}"
                      for i, f in enumerate(fields))
    return counts.selectExpr(
        f"stack({len(fields)}, {pairs}) as (column_name, data_type, nulls)", "_rows"
    ).select("column_name", "data_type", F.col("_rows").alias("rows"),
             F.col("nulls").cast("bigint").alias("nulls"))


def reason_counts(rows_with_reason: DataFrame) -> DataFrame:
    """Rows per reason, with a null-reason row for accepted rows."""
    return rows_with_reason.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def transform_metrics(silver: DataFrame) -> DataFrame:
    """Silver summary: rows, distinct users and sessions, row-weighted mean
    session size, rows per price tier."""
    tier = F.col("price_tier")
    return silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("unique_users"),
        F.countDistinct("user_session").alias("unique_sessions"),
        F.avg("events_in_session").alias("avg_events_per_session"),
        *[F.count_if(tier == F.lit(t)).alias(f"rows_{t}")
          for t in ("low", "medium", "high", "luxury")],
        F.count_if(tier.isNull()).alias("rows_no_tier"))


def row_count_gate(counts: dict[str, DataFrame]) -> DataFrame:
    """One row per stage: its row count, bounds and whether it passed.

    ``counts`` maps a stage name to the table whose rows are counted; the
    counts run as aggregations, never by collecting rows.
    """
    out = None
    for stage, table in counts.items():
        lo, hi = ROW_COUNT_BOUNDS[stage]
        row = table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), "rows",
            F.lit(lo).cast("bigint").alias("lower_bound"),
            F.lit(hi).cast("bigint").alias("upper_bound"),
            F.col("rows").between(lo, hi).alias("passed"))
        out = row if out is None else out.unionByName(row)
    return out


def run_alerts(runs: DataFrame) -> DataFrame:
    """One row per (run, alert) whose rule the run's metrics break.

    Absent metrics count as 0; runs of every status are checked.
    """
    filled = runs.select("run_id", *[F.coalesce(F.col(m), F.lit(0)).alias(m)
                                     for m in RUN_METRICS])
    fired = F.array_compact(F.array(*[F.when(F.expr(cond), F.lit(msg))
                                      for msg, cond in RUN_ALERTS]))
    return filled.select("run_id", F.explode(fired).alias("alert"))
