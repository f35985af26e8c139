"""Feature-store jobs: feature rows, history, snapshot, lookups, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.events import purchase_label
from clickwise.functions.timeparse import weekday_sunday_zero
from clickwise.operators import features
from clickwise.plans.warehouse import raw_events
from clickwise.schemas import FEATURE_COLUMNS
from clickwise.session import run_folder, use_utc
from clickwise.sources import lake
from clickwise.sources import messages as msgs
from clickwise.sources.tables import latest_version, read_table, write_table, write_version
from clickwise.streaming import features as fstream
from clickwise.streaming.online import OnlineStore, start_upkeep
from clickwise.streaming.sinks import read_batches, run_to_end, write_batch

# Default range of the snapshot refresh job.
MATERIALIZE_START = "2025-11-10 00:00:00"
MATERIALIZE_END = "2025-11-20 00:00:00"


def feature_time_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose time passes the strict feature parse."""
    return features.parse_times(raw_events(spark, base_dir)).select("event_time",
                                                                    "event_timestamp")


def weekday_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday (Sunday 0) and purchase label of strictly parsed raw rows."""
    rows = features.parse_times(raw_events(spark, base_dir))
    return rows.select("event_timestamp", "event_type",
                       weekday_sunday_zero(F.col("event_timestamp")).alias("event_weekday"),
                       purchase_label(F.col("event_type")).alias("is_purchased"))


def session_activity_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every strictly parsed raw row with the row count of its session;
    null sessions form one group."""
    rows = features.parse_times(raw_events(spark, base_dir)).select("user_session",
                                                                    "event_timestamp")
    counts = (rows.groupBy("user_session").agg(F.count(F.lit(1)).alias("activity_count"))
              .withColumnRenamed("user_session", "_session"))
    joined = rows.join(counts, F.col("user_session").eqNullSafe(F.col("_session")), "left")
    return joined.select("user_session", "event_timestamp", "activity_count")


def valid_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed payload fields of valid raw-topic messages.

    Validation is the expensive step and its rows feed both the session
    count and the rows it is joined back to, so they are stored once per
    run and read back instead of being validated twice.
    """
    rows = fstream.valid_payload_events(msgs.read_messages(spark, base_dir))
    return write_table(rows, f"{run_folder(spark, 'valid_payloads')}/rows")


def feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows of all valid raw-topic messages as one batch."""
    return features.feature_rows(valid_payloads(spark, base_dir))


def latest_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.latest_features(feature_rows(spark, base_dir))


def training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.training_set(feature_rows(spark, base_dir))


def score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "score_requests")


def lookup_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online features of each scoring request from the latest snapshot."""
    return features.lookup_features(score_requests(spark, base_dir),
                                    latest_features(spark, base_dir))


def features_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-time features of each request within a one-day TTL."""
    return features.features_as_of(score_requests(spark, base_dir), feature_rows(spark, base_dir))


def append_history(rows: DataFrame, history_path: str, batch_id: str) -> DataFrame:
    """Append a batch to the history with its write time.

    The batch lands in its own ``batch_id`` folder, so replaying the same
    batch replaces it instead of appending it twice; the table is created
    by the first write.
    """
    stamped = rows.select(*FEATURE_COLUMNS).withColumn("created_timestamp", F.current_timestamp())
    write_batch(stamped, history_path, batch_id)
    return read_batches(rows.sparkSession, history_path)


def append_feature_history(spark: SparkSession, base_dir: str,
                           history_path: str | None = None) -> DataFrame:
    """Append the feature rows to a (new) history table and return it.

    The batch is named after its rows, so another batch never replaces it and
    the same one is not stored twice.
    """
    folder = run_folder(spark, "history")
    rows = write_table(feature_rows(spark, base_dir), f"{folder}/batch")
    count, total = rows.agg(F.count("*"), F.sum(F.xxhash64(*FEATURE_COLUMNS).cast("decimal(38,0)"))).first()
    return append_history(rows, history_path or f"{folder}/history", f"rows-{count}-{total or 0}")


def feature_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the feature stream over all messages and return the history."""
    out_dir = out_dir or run_folder(spark, "feature_stream")
    stream = msgs.read_messages(spark, base_dir, streaming=True)
    run_to_end(fstream.start_feature_ingest(stream, f"{out_dir}/history", f"{out_dir}/online",
                                            f"{out_dir}/checkpoint"))
    return read_batches(spark, f"{out_dir}/history")


def materialize(history: DataFrame, snapshot_root: str, start: str, end: str) -> DataFrame:
    """Merge history rows of [start, end) into the newest snapshot version
    and store the result as the next version; never overwrites a version."""
    spark = history.sparkSession
    last = latest_version(spark, snapshot_root)
    current = None if last is None else spark.read.parquet(f"{snapshot_root}/{last['folder']}")
    return write_version(features.merge_into_snapshot(current, history, start, end), snapshot_root)


def feature_materialization(spark: SparkSession, base_dir: str,
                            snapshot_root: str | None = None,
                            start: str = MATERIALIZE_START, end: str = MATERIALIZE_END) -> DataFrame:
    """Snapshot of rows before ``start``, then rows of [start, end) merged."""
    snapshot_root = snapshot_root or f"{run_folder(spark, 'snapshot')}/snapshot"
    history = feature_rows(spark, base_dir)
    if latest_version(spark, snapshot_root) is None:
        materialize(history, snapshot_root, "0001-01-01 00:00:00", start)
    return materialize(history, snapshot_root, start, end)


def feature_backfill(spark: SparkSession, base_dir: str, history_path: str | None = None,
                     range_name: str = "lake") -> DataFrame:
    """Rebuild feature rows from archived valid records as one batch.

    Records need a payload object and ``valid`` true. The rows replace the
    history's batch for ``range_name``, which lies beside those of the other
    writers, so running the backfill twice leaves one copy.
    """
    history_path = history_path or f"{run_folder(spark, 'backfill')}/history"
    records = lake.flatten_records(lake.read_lake_objects(read_table(spark, base_dir,
                                                                     "lake_objects")))
    usable = records.filter(F.col("has_payload") & F.coalesce(F.col("valid"), F.lit(False)))
    rows = features.feature_rows(usable)
    batch = f"backfill-{range_name}"
    write_batch(rows, history_path, batch)
    return spark.read.parquet(f"{history_path}/batch_id={batch}")


#: The session that closes the others when a stream ends; it is never returned.
END_OF_INPUT = "\x00end"


def session_activity_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Session windows (24-hour gap) of valid raw-topic events from the stateful stream.

    Events may be as late as the messages' whole time span. Once all are read,
    an event of a session of its own, later than any window can end, moves the
    watermark on, so that each window is emitted once and its state is freed.
    """
    out_dir = out_dir or run_folder(spark, "session_stream")
    times = F.get_json_object("value", "$.payload.event_time").alias("event_time")
    first, last = features.parse_times(msgs.read_messages(spark, base_dir).select(times)).agg(
        F.min("event_timestamp"), F.max("event_timestamp")).first()
    span = int((last - first).total_seconds()) + 1 if last else 1
    end = spark.range(1).select(F.lit(END_OF_INPUT).alias("user_session"),
                                (F.lit(last) + F.expr(f"INTERVAL '{span + 2 * 86_400}' SECOND")).cast("timestamp").alias("event_timestamp"))
    end.where("false").write.mode("append").parquet(f"{out_dir}/end")

    def run() -> None:
        stream = fstream.valid_payload_events(msgs.read_messages(spark, base_dir, streaming=True))
        events = features.parse_times(stream).select("user_session", "event_timestamp")
        closing = spark.readStream.schema(end.schema).parquet(f"{out_dir}/end")
        run_to_end(fstream.start_session_activity(events.unionByName(closing), f"{out_dir}/out", f"{out_dir}/checkpoint", f"{span} seconds"))

    run()
    if last:
        end.write.mode("append").parquet(f"{out_dir}/end")
        run()
    return read_batches(spark, f"{out_dir}/out")


def online_store_upkeep(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the online store with a stream over the stored feature history; returns the store."""
    out_dir = out_dir or run_folder(spark, "online_store")
    use_utc(spark)
    schema = spark.read.parquet(f"{base_dir.rstrip('/')}/feature_history.parquet").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 100).parquet(msgs.table_glob(base_dir, "feature_history"))
    store = OnlineStore(spark, f"{out_dir}/store")
    run_to_end(start_upkeep(stream, store, f"{out_dir}/checkpoint"))
    return store.read()


# DuckDB statements of the same results.
FEATURE_TS_SQL = r"""CASE WHEN regexp_full_match(event_time,
  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?')
  THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') END"""

FEATURE_TIME_PARSE_SQL = f"""SELECT event_time, event_timestamp FROM (
  SELECT event_time, {FEATURE_TS_SQL} AS event_timestamp FROM shop_events)
WHERE event_timestamp IS NOT NULL"""

WEEKDAY_LABEL_SQL = f"""SELECT event_timestamp, event_type,
  CAST(dayofweek(event_timestamp) AS INTEGER) AS event_weekday,
  CASE WHEN lower(event_type) = 'purchase' THEN 1 ELSE 0 END AS is_purchased
FROM (SELECT event_type, {FEATURE_TS_SQL} AS event_timestamp FROM shop_events)
WHERE event_timestamp IS NOT NULL"""

SESSION_ACTIVITY_COUNT_SQL = f"""SELECT user_session, event_timestamp,
  count(*) OVER (PARTITION BY user_session) AS activity_count
FROM (SELECT user_session, {FEATURE_TS_SQL} AS event_timestamp FROM shop_events)
WHERE event_timestamp IS NOT NULL"""
