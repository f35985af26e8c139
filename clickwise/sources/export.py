"""The raw event export: Parquet or (gzipped) CSV with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.schemas import EVENT_SCHEMA

FORMATS = ("parquet", "csv")


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the export with the declared nine-column schema, never inferred.

    CSV files have a header row and may be gzip-compressed (detected from
    the ``.gz`` extension); empty fields read as null. Values keep their
    padding on write and read, so ``' view'`` stays distinct from ``view``.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}")
    reader = spark.read.schema(EVENT_SCHEMA)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return reader.parquet(path)


def write_events(events: DataFrame, path: str, fmt: str = "parquet",
                 compression: str | None = None) -> None:
    """Write the export in ``fmt`` (CSV with a header, gzip by default)."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}")
    writer = events.select(*EVENT_SCHEMA.fieldNames()).write.mode("errorifexists")
    if fmt == "csv":
        (writer.option("header", "true").option("compression", compression or "gzip")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(path))
    else:
        writer.option("compression", compression or "snappy").parquet(path)
