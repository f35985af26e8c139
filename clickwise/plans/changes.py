"""Change-feed jobs: unwrap, normalize and publish, merge into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import envelopes
from clickwise.schemas import EVENT_COLUMNS
from clickwise.session import run_folder, use_utc
from clickwise.sources import changes as cf
from clickwise.sources.messages import CHANGE_TOPIC, table_glob
from clickwise.sources.tables import latest_version, read_table, write_version
from clickwise.streaming.sinks import read_batches, run_to_end, write_batch

TABLE = "event_changes"


def change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, TABLE)


def unwrap_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """After-images of writes; deletes and tombstones give nothing."""
    return cf.unwrap_changes(change_feed(spark, base_dir))


def change_envelopes(rows: DataFrame) -> DataFrame:
    """Connect-style change-topic envelopes of normalized change rows, with
    the event time written back as ISO text with microseconds and Z."""
    iso = F.date_format("event_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    payload = rows.withColumn("event_time", iso)
    fields = F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), {"ignoreNullFields": "false"})
    value = F.concat(F.lit('{"schema": '), F.lit(envelopes.CHANGE_TOPIC_SCHEMA),
                     F.lit(', "payload": '), fields, F.lit("}"))
    return payload.select("change_lsn", F.lit(CHANGE_TOPIC).alias("topic"), value.alias("value"))


def publish_changes(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Stream normalized changes as envelopes to the change-topic output.

    The checkpoint records the feed position already published, so a
    restart resumes after it and publishes nothing twice.
    """
    schema = change_feed(spark, base_dir).schema
    stream = spark.readStream.schema(schema).parquet(table_glob(base_dir, TABLE))
    query = (change_envelopes(cf.normalize_changes(stream)).writeStream
             .foreachBatch(lambda b, i: write_batch(b, f"{out_dir}/topic", i))
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_batches(spark, f"{out_dir}/topic")


def change_feed_to_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalized event rows of the change feed, published to the change topic."""
    out_dir = out_dir or run_folder(spark, "change_topic")
    publish_changes(spark, base_dir, out_dir)
    return cf.normalize_changes(change_feed(spark, base_dir))


def change_feed_merge(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the change feed into the stored events table.

    Each merge stores a new version of the table together with the last log
    position it applied; the next merge reads only later changes (a filter
    pushed into the scan) and returns the table as it is if there are none.
    """
    table_root = table_root or f"{run_folder(spark, 'events_table')}/table"
    last = latest_version(spark, table_root)
    feed = change_feed(spark, base_dir)
    current = None if last is None else spark.read.parquet(f"{table_root}/{last['folder']}")
    if last is not None and last["mark"] is not None:
        feed = feed.filter(F.col("change_lsn") > F.lit(int(last["mark"])))
    newest = feed.agg(F.max("change_lsn")).first()[0]
    if newest is None and current is not None:
        return current
    if newest is not None:  # changes that arrive meanwhile are left to the next merge
        feed = feed.filter(F.col("change_lsn").isNull() | (F.col("change_lsn") <= F.lit(newest)))
    return write_version(cf.merge_changes(current, feed), table_root,
                         None if newest is None else str(newest))


UNWRAP_CHANGES_SQL = """SELECT change_lsn, op, after.event_time AS event_time, after.event_type AS event_type,
  after.product_id AS product_id, after.category_id AS category_id, after.category_code AS category_code,
  after.brand AS brand, after.price AS price, after.user_id AS user_id, after.user_session AS user_session
FROM event_changes WHERE op IN ('c', 'r', 'u') AND after IS NOT NULL"""

CHANGE_FEED_MERGE_SQL = """WITH actions AS (
  SELECT after.event_time AS k, change_lsn, after AS image FROM event_changes
    WHERE op IN ('c', 'r', 'u') AND after IS NOT NULL
  UNION ALL
  SELECT before.event_time, change_lsn, NULL FROM event_changes WHERE op = 'd' AND before IS NOT NULL),
last AS (SELECT k, arg_max_null(image, change_lsn) AS image, max(change_lsn) AS change_lsn
  FROM actions GROUP BY k)
SELECT image.event_time AS event_time, image.event_type AS event_type, image.product_id AS product_id,
  image.category_id AS category_id, image.category_code AS category_code, image.brand AS brand,
  image.price AS price, image.user_id AS user_id, image.user_session AS user_session, change_lsn
FROM last WHERE image IS NOT NULL"""

CHANGE_FEED_TO_EVENTS_SQL = r"""SELECT change_lsn, op,
  CASE WHEN regexp_full_match(after.event_time, '[0-9]+')
         THEN make_timestamp(TRY_CAST(after.event_time AS BIGINT))
       WHEN regexp_full_match(after.event_time,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN TRY_CAST(after.event_time AS TIMESTAMPTZ) END AS event_ts,
  after.event_type AS event_type, after.product_id AS product_id, after.category_id AS category_id,
  after.category_code AS category_code, after.brand AS brand,
  CASE WHEN after.price < 0 THEN 0.0 ELSE after.price END AS price,
  after.user_id AS user_id, after.user_session AS user_session
FROM event_changes WHERE op IN ('c', 'r', 'u') AND after IS NOT NULL"""
