"""Topic messages as batch or streaming DataFrames.

In production the messages come from Kafka (``format='kafka'``, one
subscription covering every topic). Offline, the same rows are a Parquet
table of (topic, kafka_partition, msg_offset, msg_time, msg_key, value),
which the file stream source reads incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.session import use_utc
from clickwise.sources.tables import spread

RAW_TOPIC = "web.behavior.raw"
CHANGE_TOPIC = "web.behavior.changes"
DEFAULT_TOPICS = [RAW_TOPIC, CHANGE_TOPIC]


def table_glob(base_dir: str, name: str) -> str:
    """A glob that matches exactly the table file; the streaming file source
    reads folders or globs, not single files."""
    return f"{base_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_messages(spark: SparkSession, base_dir: str, name: str = "event_messages",
                  streaming: bool = False, max_files_per_trigger: int | None = None,
                  spread_rows: bool = True) -> DataFrame:
    """Messages from the Parquet table ``name``, as a batch or a stream.

    Batch reads are spread over all cores for parsing unless ``spread_rows``
    is false (for cheap probes such as ``existing_topics``).
    """
    use_utc(spark)
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if not streaming:
        scan = spark.read.parquet(path)
        return spread(scan) if spread_rows else scan
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_glob(base_dir, name))


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str],
               starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None, skip_lost_messages: bool = False) -> DataFrame:
    """Messages of ``topics`` from Kafka as a stream, in the table's columns.

    ``max_offsets_per_trigger`` caps a micro-batch; ``min_partitions`` splits
    topic partitions into more Spark tasks (no shuffle), so validation uses
    every core even when the topic has few partitions. If messages expired
    before they were read, the stream fails, unless ``skip_lost_messages``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(not skip_lost_messages).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_time"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


def select_topics(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Messages of the listed topics, unchanged, repeated values kept."""
    return messages.filter(F.col("topic").isin(*topics))


def union_topics(sources: list[DataFrame]) -> DataFrame:
    """Bag union of per-topic message frames; fails when there are none."""
    if not sources:
        raise ValueError("no input topic exists")
    out = sources[0]
    for df in sources[1:]:
        out = out.unionByName(df)
    return out


def existing_topics(messages: DataFrame, topics: list[str]) -> list[str]:
    """The listed topics that hold at least one message.

    One bounded probe per topic (``limit(1)``), so the check never scans a
    whole topic; raises when none of the topics has messages.
    """
    present = [t for t in topics
               if messages.filter(F.col("topic") == F.lit(t)).limit(1).count() > 0]
    if not present:
        raise ValueError(f"none of the topics {topics} has messages")
    return present


def write_messages(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Stream a ``value`` column to a Kafka topic (production sink)."""
    return (df.select(F.col("value").cast("string"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())
