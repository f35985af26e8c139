"""Session settings and shared storage locations.

Jobs write intermediate and output tables below one shared root. On a cluster
that root is the folder named by ``spark.checkpoint.dir`` (a shared file
system or object store); it is read from the session, never invented. Only a
local-mode session without that setting gets a private scratch folder, which
keeps tests and single-machine runs self-contained.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every date, hour and day name is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``cores`` cores.

    File splits of about 256 MB, and an initial shuffle width of one
    partition per 256 MB of input (at least three per core) that adaptive
    execution coalesces for smaller stages; skewed partitions over the
    advisory size are split.
    """
    partitions = max(3 * cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def build_session(app_name: str = "clickwise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  settings: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; the UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in (settings or {}).items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh scratch folder, registered as
    its checkpoint folder; a cluster session without one is a configuration
    error, because a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for job tables")
    root = tempfile.mkdtemp(prefix="clickwise-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/clickwise/{job}/{uuid.uuid4().hex}"
