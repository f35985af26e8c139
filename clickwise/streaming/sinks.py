"""Exactly-once micro-batch sinks on plain files.

Each micro-batch is written to its own ``batch_id=N`` folder with overwrite,
so a batch that is replayed after a failure replaces its own earlier partial
output instead of adding to it. Readers see the union of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch idempotently below ``path``."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")


def read_batches(spark, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """All committed micro-batches below ``path``, without the batch column."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
