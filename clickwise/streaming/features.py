"""Continuous feature ingestion and stateful session activity.

The feature stream validates each micro-batch of messages, builds feature
rows in ``foreachBatch`` (the session count is therefore per batch), appends
them to the history and the online store. A replayed batch replaces its own
rows of the history and changes nothing in the store; an exception fails the
batch and the checkpoint replays it on restart.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators import envelopes, features
from clickwise.sources.messages import RAW_TOPIC
from clickwise.sources.tables import spread
from clickwise.streaming.online import OnlineStore
from clickwise.streaming.sinks import write_batch


def valid_payload_events(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Typed event columns of the valid messages of ``topics``."""
    topics = topics or [RAW_TOPIC]
    checked = envelopes.with_verdict(messages.filter(F.col("topic").isin(*topics)))
    return envelopes.rows_where(checked, F.col("valid"),
                                envelopes.payload_fields(F.col("_payload"), F.col("_payload_text")))


def history_rows(payloads: DataFrame) -> DataFrame:
    """Feature rows of already validated payloads, stamped with the write time."""
    return features.feature_rows(payloads).withColumn("created_timestamp", F.current_timestamp())


def start_feature_ingest(messages: DataFrame, history_path: str, online_path: str,
                         checkpoint: str, available_now: bool = True,
                         interval: str = "4 seconds"):
    """Start the feature stream (every ``interval``, or once over all data)."""
    store = OnlineStore(messages.sparkSession, online_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Validation runs once per batch: its rows feed both the session
        # count and the rows the count is joined back to.
        payloads = valid_payload_events(spread(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        rows = history_rows(payloads).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(rows, history_path, batch_id)
        store.add(rows)
        rows.unpersist()
        payloads.unpersist()

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


def online_snapshot(spark, online_path: str) -> DataFrame:
    """Current online store: the latest row per key."""
    return OnlineStore(spark, online_path).read().drop("created_timestamp")


SESSION_GAP = "24 hours"


def session_windows(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Activity windows per session: a gap longer than ``gap`` starts a new one.

    ``session_window`` closes a window when the next event is at or after
    ``last + gap``; widening the gap by one microsecond makes a gap of
    exactly ``gap`` stay in the window. ``session_end`` is the last event
    plus ``gap``. Works on batch and streaming frames alike.
    """
    wide = F.session_window("event_timestamp", f"{gap} 1 microsecond")
    return (events.filter(F.col("user_session").isNotNull())
            .groupBy("user_session", wide.alias("w"))
            .agg(F.min("event_timestamp").alias("session_start"),
                 F.max("event_timestamp").alias("last_event"),
                 F.count(F.lit(1)).alias("events"))
            .select("user_session", "session_start",
                    (F.col("last_event") + F.expr(f"INTERVAL {gap}")).alias("session_end"),
                    "events"))


def start_session_activity(events: DataFrame, out_path: str, checkpoint: str,
                           lateness: str, available_now: bool = True):
    """Stateful session windows over an event stream.

    The watermark trails the latest event time by ``lateness``; each window
    is emitted once, after the watermark passes its end, and window state
    lives in the checkpoint so a restart resumes it.
    """
    windows = session_windows(events.withWatermark("event_timestamp", lateness))
    writer = (windows.writeStream.outputMode("append")
              .foreachBatch(lambda b, i: write_batch(b, out_path, i))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def open_windows(spark, checkpoint: str, gap: str = SESSION_GAP) -> DataFrame:
    """Windows still held in a session stream's checkpointed state.

    Read with Spark's state data source; these are the windows the
    watermark has not closed yet, in the same shape as emitted windows.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.user_session").alias("user_session"),
                        F.col("value.min").alias("session_start"),
                        (F.col("value.max") + F.expr(f"INTERVAL {gap}")).alias("session_end"),
                        F.col("value.count").alias("events"))
