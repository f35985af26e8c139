"""Continuous validation of the event topics.

One streaming query parses each message once, attaches its verdict and, in
``foreachBatch``, writes the batch to a valid and an invalid output. The
batch is persisted so both writes share one parse. A second stream reads
the invalid output and raises alerts; a third keeps per-second throughput.
Checkpoints make restarts resume where the last committed batch ended, and
the per-batch folders make a replayed batch replace its own output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators import envelopes
from clickwise.sources.tables import spread
from clickwise.streaming.sinks import read_batches, run_to_end, write_batch

def verdicts(messages: DataFrame) -> DataFrame:
    """Messages with verdict columns, the processing time and the verdict
    record text that the outputs carry."""
    checked = envelopes.with_verdict(messages)
    return checked.select(
        "topic", "kafka_partition", "msg_offset", "msg_time", "valid", "error_type",
        "error_message", envelopes.processed_time().alias("processed_at"),
        envelopes.verdict_record().alias("record"))


def start_validation(messages: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = True, interval: str = "4 seconds"):
    """Start the validation stream; outputs are ``out_dir/valid`` and
    ``out_dir/invalid``."""
    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        valid, invalid = envelopes.route(batch)
        write_batch(valid, f"{out_dir}/valid", batch_id)
        write_batch(invalid, f"{out_dir}/invalid", batch_id)
        batch.unpersist()

    writer = (messages.writeStream.foreachBatch(lambda b, i: route(verdicts(spread(b)), i))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


def routed_results(spark, out_dir: str) -> DataFrame:
    """Both outputs as one table with a ``route`` column."""
    valid = read_batches(spark, f"{out_dir}/valid").withColumn("route", F.lit("valid"))
    invalid = read_batches(spark, f"{out_dir}/invalid").withColumn("route", F.lit("invalid"))
    return valid.unionByName(invalid)


def run_validation(messages: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Process everything available, then return the routed results."""
    run_to_end(start_validation(messages, out_dir, checkpoint))
    return routed_results(messages.sparkSession, out_dir)


def start_alerts(spark, invalid_dir: str, out_dir: str, checkpoint: str,
                 available_now: bool = True):
    """Second stream: alerts for every record in the invalid output."""
    schema = read_batches(spark, invalid_dir).schema
    invalid = spark.readStream.schema(schema).parquet(invalid_dir)
    alerts = envelopes.alerts_from_verdicts(
        invalid.select("topic", "kafka_partition", "msg_offset", "record"))
    writer = (alerts.writeStream.foreachBatch(
        lambda b, i: write_batch(b, out_dir, i)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def throughput(verdict_rows: DataFrame) -> DataFrame:
    """Messages, valid and invalid counts per UTC second of broker time."""
    return (verdict_rows.groupBy(F.window("msg_time", "1 second").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("valid")).alias("valid_messages"),
                 F.count_if(~F.col("valid")).alias("invalid_messages"))
            .select(F.col("w.start").alias("window_start"), "messages", "valid_messages",
                    "invalid_messages"))


def start_throughput(messages: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = True, lateness: str | None = None):
    """Per-second counts kept as windowed state across batches and restarts.

    Update mode emits every window a batch changed; each emitted version is
    stored with its batch id and the newest version per window is the
    current count, so late messages still land in their own second. Without
    ``lateness`` every window stays in state; with it (for example
    ``"1 hour"``) a watermark bounds the state and drops messages later
    than that.
    """
    if lateness:
        messages = messages.withWatermark("msg_time", lateness)
    checked = envelopes.with_verdict(messages).select("msg_time", "valid")
    writer = (throughput(checked).writeStream.outputMode("update")
              .foreachBatch(lambda b, i: write_batch(b, out_dir, i))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_throughput(spark, out_dir: str) -> DataFrame:
    """Newest emitted version of every per-second window."""
    versions = spark.read.parquet(out_dir)
    latest = versions.groupBy("window_start").agg(
        F.max_by(F.struct("messages", "valid_messages", "invalid_messages"),
                 F.col("batch_id")).alias("v"))
    return latest.select("window_start", "v.messages", "v.valid_messages", "v.invalid_messages")
