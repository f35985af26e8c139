"""Jobs that carry topic messages all the way: to alerts, and to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.plans import lake, messages
from clickwise.session import run_folder
from clickwise.sources.messages import read_messages
from clickwise.streaming import delivery
from clickwise.streaming.sinks import run_to_end

ALERT = ["severity", "error_type", "error_message"]


def message_stream(spark: SparkSession, base_dir: str, files_at_once: int | None = None) -> DataFrame:
    """The stored messages as a stream, dealt to all cores, since one file would keep one core busy."""
    stream = read_messages(spark, base_dir, streaming=True, max_files_per_trigger=files_at_once)
    return stream.repartition(spark.sparkContext.defaultParallelism)


def stored_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the messages as a stream, and raise alerts as a second stream over its invalid output.

    A run with an earlier ``out_dir`` goes on where that one ended.
    """
    out_dir = out_dir or run_folder(spark, "alerts")
    run_to_end(delivery.start_routing(message_stream(spark, base_dir), out_dir))
    run_to_end(delivery.start_stored_alerts(spark, out_dir))
    return spark.read.parquet(f"{out_dir}/alerts")


def stream_alerts_end_to_end(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the alerts of the two streams with those of one batch over the same messages.

    One row per message that either side has an alert for, with the stream's
    alert, the number of alerts on each side, and whether they agree.
    """
    def per_message(alerts: DataFrame, side: str) -> DataFrame:
        return alerts.groupBy(*messages.KEY).agg(F.count("*").alias(f"{side}_alerts"), F.min(F.struct(*ALERT)).alias(side))

    both = (per_message(stored_alerts(spark, base_dir, out_dir), "stream")
            .join(per_message(messages.batch_alerts(spark, base_dir), "batch"), messages.KEY, "full"))
    counts = [F.coalesce(f"{side}_alerts", F.lit(0)).cast("bigint") for side in ("stream", "batch")]
    matches = (counts[0] == 1) & (counts[1] == 1) & F.col("stream").eqNullSafe(F.col("batch"))
    return both.select(*messages.KEY, *[F.col("stream")[c].alias(c) for c in ALERT],
                       counts[0].alias("stream_alerts"), counts[1].alias("batch_alerts"), matches.alias("matches"))


def stream_to_warehouse(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        files_at_once: int | None = None) -> DataFrame:
    """Carry the messages into the fact table: validate, archive, and load the archived files.

    Each step goes on where an earlier run with the same ``out_dir`` ended:
    the streams from their checkpoints, the load from its list of loaded
    files, which grows only after the fact table is written. Returns the facts.
    """
    out_dir = out_dir or run_folder(spark, "delivery")
    run_to_end(delivery.start_routing(message_stream(spark, base_dir, files_at_once), out_dir))
    run_to_end(delivery.start_archive(spark, out_dir))
    return lake.load_lake_files(spark, f"{out_dir}/lake", f"{out_dir}/warehouse")
