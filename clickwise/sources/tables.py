"""Reading the system's Parquet tables and writing job tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: Of stored tables: hashes and session ids, as hexadecimal text, take half the room they do with snappy.
COMPRESSION = "zstd"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spread(spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has
    cores, so row-heavy parsing is not left to one task.

    A large input already has at least one partition per core and is
    returned unchanged, so this never adds a shuffle at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except (NotImplementedError, AttributeError):
        # Sessions without the RDD layer (Spark Connect) keep the scan as is.
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Returning the re-read table cuts the lineage, so later stages start from
    files instead of recomputing, and a lost executor only replays from here.
    """
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def literal_rows(spark: SparkSession, columns: list[tuple[str, str]],
                 rows: list[tuple]) -> DataFrame:
    """A small table of driver-side values (a handful of metric rows).

    Built from literals in the JVM, without a Python-to-JVM data transfer.
    """
    parts = [spark.range(1).select(*[F.lit(v).cast(t).alias(n)
                                     for (n, t), v in zip(columns, row)]) for row in rows]
    if not parts:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in columns])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_version(spark: SparkSession, root: str) -> Row | None:
    """The newest version listed at ``root`` (version, folder, mark), or None."""
    listed = read_if_exists(spark, f"{root}/versions")
    return None if listed is None else listed.orderBy(F.desc("version"), F.desc("folder")).first()


def commit_version(spark: SparkSession, root: str, folder: str, mark: str | None = None) -> None:
    """List ``folder``, which holds complete data, as the newest version.

    ``mark`` is kept with it, such as the last log position applied.
    """
    last = latest_version(spark, root)
    literal_rows(spark, [("version", "bigint"), ("folder", "string"), ("mark", "string")],
                 [(0 if last is None else last["version"] + 1, folder, mark)]
                 ).write.mode("append").parquet(f"{root}/versions")


def write_version(df: DataFrame, root: str, mark: str | None = None) -> DataFrame:
    """Store ``df`` as the next version of the table at ``root``.

    Each attempt has a folder of its own and counts only once it is listed,
    so a write that stops halfway changes nothing and blocks no later one.
    """
    folder = f"data/{uuid.uuid4().hex}"
    stored = write_table(df, f"{root}/{folder}")
    commit_version(df.sparkSession, root, folder, mark)
    return stored
