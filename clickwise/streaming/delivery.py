"""Chained streams from topic messages to alerts and lake files.

The first stream validates messages and stores them by route; the others read
what it stored. All use Spark's file sink, whose log names the files of
complete micro-batches. A reader follows that log, so files of a batch that
stopped halfway are never seen, and a restart of any stream neither loses nor
repeats a row. Outputs and checkpoints lie together below one folder, as an
output only belongs to the checkpoint that it was written with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators import envelopes
from clickwise.streaming.validation import verdicts

ROUTED = ("topic string, kafka_partition int, msg_offset bigint, msg_time timestamp, valid boolean, error_type string, "
          "error_message string, processed_at timestamp, record string, route string")
#: Lake folders, from the broker time of a record in UTC.
HOUR_FOLDERS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}


def _start(rows: DataFrame, root: str, name: str, fmt: str, partition_by: list[str], interval: str | None) -> StreamingQuery:
    writer = (rows.writeStream.format(fmt).partitionBy(*partition_by).option("path", f"{root}/{name}")
              .option("checkpointLocation", f"{root}/checkpoints/{name}"))
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def start_routing(messages: DataFrame, root: str, interval: str | None = None) -> StreamingQuery:
    """Validate messages and store each as ``valid`` or ``invalid`` in ``root/routed``.

    Runs every ``interval``, or once over all there is.
    """
    route = F.when(F.col("valid"), "valid").otherwise("invalid")
    return _start(verdicts(messages).withColumn("route", route), root, "routed", "parquet", ["route"], interval)


def read_route(spark: SparkSession, root: str, route: str) -> DataFrame:
    """The stored messages of one route as a stream."""
    return spark.readStream.schema(ROUTED).parquet(f"{root}/routed").where(F.col("route") == route)


def start_stored_alerts(spark: SparkSession, root: str, interval: str | None = None) -> StreamingQuery:
    """Raise an alert for each stored invalid message, in ``root/alerts``."""
    invalid = read_route(spark, root, "invalid").select("topic", "kafka_partition", "msg_offset", "record")
    return _start(envelopes.alerts_from_verdicts(invalid), root, "alerts", "parquet", [], interval)


def start_archive(spark: SparkSession, root: str, interval: str | None = None) -> StreamingQuery:
    """Archive each stored valid message as a line of JSON in hour folders of ``root/lake``."""
    hours = [F.date_format("msg_time", form).alias(name) for name, form in HOUR_FOLDERS.items()]
    return _start(read_route(spark, root, "valid").select("record", *hours), root, "lake", "text", [*HOUR_FOLDERS], interval)
