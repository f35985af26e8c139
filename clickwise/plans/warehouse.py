"""Warehouse jobs over the raw event export: bronze, silver, gold and views.

Each public function takes a session and the folder holding the input tables
and returns a DataFrame. Functions that the warehouse load runs as steps
(bronze, silver, gold) also write their tables below the session's shared
folder, and return the stored rows so downstream work starts from files.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.events import category_level, feature_category_levels, price_tier
from clickwise.functions.events import record_hash as record_hash_expr
from clickwise.functions.timeparse import parse_event_time
from clickwise.operators import bronze, gold, quality, silver
from clickwise.schemas import EVENT_COLUMNS, EVENT_SCHEMA, FACT_COLUMNS, FACT_SCHEMA
from clickwise.session import run_folder, use_utc
from clickwise.sources.export import read_events
from clickwise.sources.tables import COMPRESSION, read_if_exists, read_table, spread, write_table

RAW_TABLE = "shop_events"
# Stand-in split date for partial loads: rows parsed before it form the
# earlier load.
EARLIER_LOAD_BEFORE = "2025-11-16 00:00:00"


def raw_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw export with its declared nine-column schema."""
    use_utc(spark)
    return spread(read_events(spark, f"{base_dir.rstrip('/')}/{RAW_TABLE}.parquet"))


# --- row-level checks and expressions ---------------------------------------

def check_event_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with the first broken value rule (price, then event type)."""
    return bronze.check_event_values(raw_events(spark, base_dir))


def required_field_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with the first missing required field."""
    return bronze.required_field_check(raw_events(spark, base_dir))


def record_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with their identity hash."""
    return raw_events(spark, base_dir).withColumn("record_hash", record_hash_expr())


def price_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw price with its tier."""
    return raw_events(spark, base_dir).select(
        "price", price_tier(F.col("price")).alias("price_tier"))


def category_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category code with its first three levels."""
    code = F.col("category_code")
    return raw_events(spark, base_dir).select(
        "category_code", *[category_level(code, i).alias(f"category_l{i}") for i in (1, 2, 3)])


def feature_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category code split once for the feature path."""
    first, rest = feature_category_levels(F.col("category_code"))
    return raw_events(spark, base_dir).select(
        "category_code", first.alias("category_code_level1"),
        rest.alias("category_code_level2"))


def time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw time with its parsed instant, date, hour and day name."""
    return silver.add_time_parts(raw_events(spark, base_dir).select("event_time"))


def export_events_typed(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the export as typed Parquet partitioned by event date.

    Rows keep their nine columns and gain ``event_ts`` and ``event_date``;
    rows whose time does not parse go to the null-date partition. Returns
    the rows read back from the written folder.
    """
    out_path = out_path or run_folder(spark, "events_typed")
    typed = raw_events(spark, base_dir).withColumn(
        "event_ts", parse_event_time(F.col("event_time"))).withColumn(
        "event_date", F.to_date("event_ts"))
    (typed.hint("rebalance", "event_date").write.mode("errorifexists")
     .partitionBy("event_date").parquet(out_path))
    return (spark.read.schema(typed.schema).parquet(out_path)
            .select(*EVENT_COLUMNS, "event_ts", "event_date"))


# --- bronze -------------------------------------------------------------------

def validation_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows per reject reason (null for accepted rows)."""
    return quality.reason_counts(bronze.with_reject_reason(raw_events(spark, base_dir)))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, row count and null count of every raw column."""
    return quality.column_profile(raw_events(spark, base_dir))


def bronze_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the bronze layer with its run metrics.

    Writes ``bronze`` (accepted rows), ``validation_metrics`` (rows per
    reason) and ``row_count_gate`` (raw count against its bounds) below
    ``out_dir`` and returns the stored bronze rows. An input with no
    accepted row gives an empty bronze table.
    """
    out_dir = out_dir or run_folder(spark, "bronze")
    events = raw_events(spark, base_dir)
    write_table(quality.reason_counts(bronze.with_reject_reason(events)),
                f"{out_dir}/validation_metrics")
    write_table(quality.row_count_gate({"raw": events}).filter("stage = 'raw'"),
                f"{out_dir}/row_count_gate")
    return write_table(bronze.bronze_rows(events), f"{out_dir}/bronze")


def bronze_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return bronze.bronze_rows(raw_events(spark, base_dir))


# --- silver -------------------------------------------------------------------

def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """First accepted row per record hash."""
    return silver.dedupe_events(bronze_rows(spark, base_dir))


def session_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session of the deduplicated rows: count, time span, prices."""
    deduped = silver.add_time_parts(silver.dedupe_events(bronze_rows(spark, base_dir)))
    return silver.session_metrics(deduped)


def silver_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.silver_rows(bronze_rows(spark, base_dir))


def silver_transform(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the silver layer and its summary metrics."""
    out_dir = out_dir or run_folder(spark, "silver")
    stored = write_table(silver_rows(spark, base_dir), f"{out_dir}/silver")
    write_table(quality.transform_metrics(stored), f"{out_dir}/transform_metrics")
    return stored


def transform_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct users and sessions, mean session size, rows per tier."""
    return quality.transform_metrics(silver_rows(spark, base_dir))


# --- gold ---------------------------------------------------------------------

def dim_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.dim_user(silver_rows(spark, base_dir))


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.dim_product(silver_rows(spark, base_dir))


def dim_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.dim_category(silver_rows(spark, base_dir))


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.dim_date(silver_rows(spark, base_dir))


def build_fact_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.fact_events(silver_rows(spark, base_dir))


def stored_facts_for(stored: DataFrame | None, batch: DataFrame) -> DataFrame | None:
    """The stored facts a batch can collide with: those of the batch's dates.

    A record hash fixes the raw event time and so the event date; facts of
    other dates cannot share a key. The dates, a few for an hourly load, are
    looked up first and given as values, so that only their partitions of the
    stored table are read. Facts with no date live in their own partition.
    """
    if stored is None:
        return None
    dates = [row.event_date for row in batch.select("event_date").distinct().collect()]
    same = F.col("event_date").isin([date for date in dates if date is not None])
    return stored.filter(same | F.col("event_date").isNull() if None in dates else same)


def load_star(silver_table: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Insert-if-absent load of the four dimensions and the fact table.

    Tables live at ``out_dir/<name>``; each load appends only keys that are
    not stored yet, so a reload adds nothing. Dimensions are written before
    facts so that no stored fact refers to a missing dimension row. Facts
    are partitioned by event date.
    """
    spark = silver_table.sparkSession
    tables: dict[str, DataFrame] = {}
    for name, new in gold.build_dimensions(silver_table).items():
        path = f"{out_dir}/dim_{name}"
        stored = read_if_exists(spark, path)
        key = gold.DIMENSION_KEYS[name]
        gold.insert_if_absent(stored, new, [key]).write.mode("append").parquet(path)
        tables[name] = spark.read.parquet(path)
    path = f"{out_dir}/fact_events"
    facts = gold.fact_events(silver_table)
    stored = stored_facts_for(read_if_exists(spark, path), facts)
    fresh = gold.insert_if_absent(stored and gold.pack_facts(stored), gold.pack_facts(facts), ["record_hash"], unique=True)
    # Rebalance by date: adaptive execution splits a large date over several
    # tasks and merges small ones, so each date gets few, well-sized files.
    (gold.unpack_facts(fresh.hint("rebalance", "event_date")).write.mode("append")
     .option("compression", COMPRESSION).partitionBy("event_date").parquet(path))
    tables["fact"] = read_facts(spark, path)
    return tables


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The stored, date-partitioned fact table with its declared types."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def gold_star_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the star schema from the silver rows and publish both views.

    Returns the stored fact table; the session summary and category
    performance views are registered as temporary views.
    """
    out_dir = out_dir or run_folder(spark, "gold")
    tables = load_star(stored_silver(spark, base_dir), out_dir)
    publish_views(tables)
    return tables["fact"]


def publish_views(tables: dict[str, DataFrame]) -> None:
    """Register ``user_session_summary`` and ``category_performance`` views."""
    dims = {k: v for k, v in tables.items() if k != "fact"}
    star = gold.star_join(tables["fact"], dims)
    gold.user_session_summary(star).createOrReplaceTempView("user_session_summary")
    gold.category_performance(star).createOrReplaceTempView("category_performance")


def stored_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows written once to a run folder and read back.

    The fact table and all four dimensions derive from silver; reading the
    stored layer five times is far cheaper than recomputing deduplication
    and session metrics for each of them. The record hash, the longest column by far,
    is made again from the stored ones when it is read.
    """
    rows = silver_rows(spark, base_dir)
    stored = write_table(rows.drop("record_hash"), f"{run_folder(spark, 'silver')}/silver")
    return stored.withColumn("record_hash", record_hash_expr()).select(*rows.columns)


def stored_dimensions(rows: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions of ``rows``, written to a run folder and read back.

    Stored tables are cheap to count, so joins can broadcast those that are
    small enough instead of shuffling every fact once per dimension.
    """
    folder = run_folder(rows.sparkSession, "dimensions")
    return {name: write_table(dim, f"{folder}/{name}") for name, dim in gold.build_dimensions(rows).items()}


def star_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = stored_silver(spark, base_dir)
    return gold.star_join(gold.fact_events(rows), stored_dimensions(rows))


def star_join_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts joined to all four dimensions."""
    return star_rows(spark, base_dir)


def user_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.user_session_summary(star_rows(spark, base_dir))


def category_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.category_performance(star_rows(spark, base_dir))


def category_unique_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.category_users_approx(star_rows(spark, base_dir))


def _parsed_before(rows: DataFrame, column: str, limit: str) -> DataFrame:
    return rows.filter(F.col(column) < F.to_timestamp(F.lit(limit)))


def orphan_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts of all accepted rows checked against dimensions of the earlier
    load (rows parsed before the split date)."""
    rows = stored_silver(spark, base_dir)
    earlier = _parsed_before(rows, "event_timestamp", EARLIER_LOAD_BEFORE)
    return gold.orphan_facts(gold.fact_events(rows), stored_dimensions(earlier))


def insert_if_absent_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the earlier load's facts, then load all facts insert-if-absent."""
    out_dir = out_dir or run_folder(spark, "insert_if_absent")
    path = f"{out_dir}/fact_events"
    bronze_all = bronze_rows(spark, base_dir)
    earlier = bronze_all.filter(parse_event_time(F.col("event_time"))
                                < F.to_timestamp(F.lit(EARLIER_LOAD_BEFORE)))
    stored = write_table(gold.fact_events(silver.silver_rows(earlier)), path)
    batch = gold.fact_events(silver.silver_rows(bronze_all))
    fresh = gold.insert_if_absent(gold.pack_facts(stored), gold.pack_facts(batch), ["record_hash"], unique=True)
    gold.unpack_facts(fresh).write.mode("append").option("compression", COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def row_count_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and fact row counts against their bounds."""
    events = raw_events(spark, base_dir)
    facts = gold.fact_events(silver.silver_rows(bronze.bronze_rows(events)))
    return quality.row_count_gate({"raw": events, "gold": facts})


def batch_run_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for batch runs whose metrics break a rule."""
    return quality.run_alerts(read_table(spark, base_dir, "job_runs"))


# --- DuckDB statements of the same results -----------------------------------------------------

# Parsed event time as in the warehouse: plain text with optional ' UTC', or
# ISO with T and Z; whole seconds.
EVENT_TS_SQL = r"""CASE
  WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?')
    THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
    THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
END"""

VALUE_REASON_SQL = """CASE
  WHEN price IS NOT NULL AND (lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') OR price <= 0) THEN 'Price should be greater than 0'
  WHEN event_type IS NOT NULL AND event_type NOT IN ('view', 'cart', 'purchase', 'remove_from_cart')
    THEN 'Event type should be one of: view, cart, purchase, remove_from_cart'
END"""

REQUIRED_REASON_SQL = """CASE
  WHEN event_time IS NULL OR event_time = '' THEN 'Missing event_time'
  WHEN event_type IS NULL OR event_type = '' THEN 'Missing event_type'
  WHEN product_id IS NULL OR product_id = 0 THEN 'Missing product_id'
  WHEN user_id IS NULL OR user_id = 0 THEN 'Missing user_id'
END"""

RECORD_HASH_SQL = """sha256(coalesce(CAST(product_id AS VARCHAR), 'None') || '|' ||
  coalesce(event_time, 'None') || '|' || coalesce(CAST(user_id AS VARCHAR), 'None'))"""

CHECK_EVENT_VALUES_SQL = f"SELECT *, {VALUE_REASON_SQL} AS reason FROM shop_events"

REQUIRED_FIELD_CHECK_SQL = f"""SELECT event_time, event_type, product_id, user_id,
  {REQUIRED_REASON_SQL} AS reason, ({REQUIRED_REASON_SQL}) IS NULL AS valid FROM shop_events"""

RECORD_HASH_ROWS_SQL = f"SELECT *, {RECORD_HASH_SQL} AS record_hash FROM shop_events"

PRICE_TIER_SQL = """SELECT price, CASE WHEN price IS NULL OR lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL
  WHEN price < 50 THEN 'low' WHEN price < 250 THEN 'medium' WHEN price < 1000 THEN 'high'
  ELSE 'luxury' END AS price_tier FROM shop_events"""

CATEGORY_LEVELS_SQL = """SELECT category_code,
  string_split(category_code, '.')[1] AS category_l1,
  CASE WHEN len(string_split(category_code, '.')) >= 2 THEN string_split(category_code, '.')[2] END AS category_l2,
  CASE WHEN len(string_split(category_code, '.')) >= 3 THEN string_split(category_code, '.')[3] END AS category_l3
FROM shop_events"""

FEATURE_CATEGORIES_SQL = """SELECT category_code,
  replace(CASE WHEN strpos(coalesce(category_code, ''), '.') > 0
     THEN substr(category_code, 1, strpos(category_code, '.') - 1)
     ELSE coalesce(category_code, '') END, 'null', '') AS category_code_level1,
  replace(CASE WHEN strpos(coalesce(category_code, ''), '.') > 0
     THEN substr(category_code, strpos(category_code, '.') + 1) END, 'null', '') AS category_code_level2
FROM shop_events"""

TIME_PARTS_SQL = f"""SELECT event_time, ts AS event_timestamp, CAST(ts AS DATE) AS event_date,
  CAST(hour(ts) AS INTEGER) AS event_hour, dayname(ts) AS day_of_week
FROM (SELECT event_time, {EVENT_TS_SQL} AS ts FROM shop_events)"""

VALIDATION_METRICS_SQL = f"""SELECT reason, count(*) AS rows FROM (
  SELECT coalesce({VALUE_REASON_SQL}, {REQUIRED_REASON_SQL}) AS reason FROM shop_events)
GROUP BY reason"""

COLUMN_PROFILE_SQL = """SELECT column_name, data_type, (SELECT count(*) FROM shop_events) AS rows, nulls
FROM (
  SELECT 'event_time' AS column_name, 'string' AS data_type, count(*) - count(event_time) AS nulls FROM shop_events
  UNION ALL SELECT 'event_type', 'string', count(*) - count(event_type) FROM shop_events
  UNION ALL SELECT 'product_id', 'bigint', count(*) - count(product_id) FROM shop_events
  UNION ALL SELECT 'category_id', 'bigint', count(*) - count(category_id) FROM shop_events
  UNION ALL SELECT 'category_code', 'string', count(*) - count(category_code) FROM shop_events
  UNION ALL SELECT 'brand', 'string', count(*) - count(brand) FROM shop_events
  UNION ALL SELECT 'price', 'double', count(*) - count(price) FROM shop_events
  UNION ALL SELECT 'user_id', 'bigint', count(*) - count(user_id) FROM shop_events
  UNION ALL SELECT 'user_session', 'string', count(*) - count(user_session) FROM shop_events)"""

BRONZE_SQL = f"""SELECT *, {RECORD_HASH_SQL} AS record_hash FROM shop_events
WHERE coalesce({VALUE_REASON_SQL}, {REQUIRED_REASON_SQL}) IS NULL"""

DEDUPE_EVENTS_SQL = f"""SELECT record_hash, event_time, product_id, user_id, event_type, price,
  category_id, category_code, brand, user_session FROM (
  SELECT *, row_number() OVER (PARTITION BY record_hash ORDER BY {EVENT_TS_SQL} NULLS LAST,
    event_type NULLS LAST, price NULLS LAST, category_id NULLS LAST, category_code NULLS LAST,
    brand NULLS LAST, user_session NULLS LAST) AS rn
  FROM ({BRONZE_SQL})) WHERE rn = 1"""

DEDUPED_TS_SQL = f"SELECT *, {EVENT_TS_SQL} AS event_timestamp FROM ({DEDUPE_EVENTS_SQL})"

SESSION_METRICS_SQL = f"""SELECT user_session, CAST(count(*) AS INTEGER) AS events_in_session,
  min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
  avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM ({DEDUPED_TS_SQL}) WHERE user_session IS NOT NULL GROUP BY user_session"""

SILVER_SQL = f"""SELECT d.record_hash, d.event_time, d.event_type, d.product_id, d.category_id,
  d.category_code, d.brand, d.price, d.user_id, d.user_session, d.event_timestamp,
  CAST(d.event_timestamp AS DATE) AS event_date, CAST(hour(d.event_timestamp) AS INTEGER) AS event_hour,
  dayname(d.event_timestamp) AS day_of_week,
  CASE WHEN d.price IS NULL OR lower(CAST(d.price AS VARCHAR)) IN ('nan', '-nan') THEN NULL WHEN d.price < 50 THEN 'low'
    WHEN d.price < 250 THEN 'medium' WHEN d.price < 1000 THEN 'high' ELSE 'luxury' END AS price_tier,
  string_split(d.category_code, '.')[1] AS category_l1,
  CASE WHEN len(string_split(d.category_code, '.')) >= 2 THEN string_split(d.category_code, '.')[2] END AS category_l2,
  CASE WHEN len(string_split(d.category_code, '.')) >= 3 THEN string_split(d.category_code, '.')[3] END AS category_l3,
  s.events_in_session, s.session_start, s.session_end, s.avg_price, s.min_price, s.max_price
FROM ({DEDUPED_TS_SQL}) d LEFT JOIN ({SESSION_METRICS_SQL}) s ON d.user_session = s.user_session"""

TRANSFORM_METRICS_SQL = f"""SELECT count(*) AS rows, count(DISTINCT user_id) AS unique_users,
  count(DISTINCT user_session) AS unique_sessions, avg(events_in_session) AS avg_events_per_session,
  count(*) FILTER (WHERE price_tier = 'low') AS rows_low,
  count(*) FILTER (WHERE price_tier = 'medium') AS rows_medium,
  count(*) FILTER (WHERE price_tier = 'high') AS rows_high,
  count(*) FILTER (WHERE price_tier = 'luxury') AS rows_luxury,
  count(*) FILTER (WHERE price_tier IS NULL) AS rows_no_tier
FROM ({SILVER_SQL})"""

DIM_USER_SQL = f"SELECT DISTINCT user_id FROM ({SILVER_SQL})"

DIM_PRODUCT_SQL = f"""SELECT product_id, brand, CAST(round(price, 2) AS DECIMAL(10,2)) AS price, price_tier
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_timestamp NULLS LAST,
  price NULLS LAST, brand NULLS LAST) AS rn FROM ({SILVER_SQL})) WHERE rn = 1"""

DIM_CATEGORY_SQL = f"""SELECT category_id, category_code, category_l1, category_l2, category_l3
FROM (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY event_timestamp NULLS LAST,
  category_code NULLS LAST) AS rn FROM ({SILVER_SQL})) WHERE rn = 1"""

DIM_DATE_SQL = f"""SELECT event_date, event_hour, day_of_week
FROM (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY event_timestamp) AS rn
  FROM ({SILVER_SQL}) WHERE event_date IS NOT NULL) WHERE rn = 1"""

# First 16 hex digits of the hash as a signed 64-bit integer.
EVENT_ID_SQL = """CAST(CAST(('0x' || substr(record_hash, 1, 16)) AS UBIGINT)::HUGEINT
  - CASE WHEN CAST(('0x' || substr(record_hash, 1, 16)) AS UBIGINT) >= 9223372036854775808
    THEN 18446744073709551616::HUGEINT ELSE 0::HUGEINT END AS BIGINT)"""

FACT_EVENTS_SQL = f"""SELECT {EVENT_ID_SQL} AS event_id, record_hash, event_type, user_id, product_id,
  category_id, event_date, event_timestamp, user_session, events_in_session FROM ({SILVER_SQL})"""

STAR_JOIN_SQL = f"""SELECT f.record_hash, f.event_type, f.user_id, f.product_id, f.category_id,
  f.event_date, f.event_timestamp, f.user_session, p.brand, CAST(p.price AS DOUBLE) AS price,
  p.price_tier, c.category_code, c.category_l1, c.category_l2, c.category_l3, d.day_of_week
FROM ({FACT_EVENTS_SQL}) f
JOIN ({DIM_USER_SQL}) u ON f.user_id = u.user_id
JOIN ({DIM_PRODUCT_SQL}) p ON f.product_id = p.product_id
JOIN ({DIM_CATEGORY_SQL}) c ON f.category_id = c.category_id
JOIN ({DIM_DATE_SQL}) d ON f.event_date = d.event_date"""

USER_SESSION_SUMMARY_SQL = f"""SELECT user_id, user_session, count(*) AS event_count,
  min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
  count(DISTINCT product_id) AS unique_products_viewed
FROM ({STAR_JOIN_SQL}) GROUP BY user_id, user_session"""

CATEGORY_PERFORMANCE_SQL = f"""SELECT category_l1, category_l2, category_l3, count(*) AS view_count,
  count(DISTINCT user_id) AS unique_users, avg(price) AS avg_price
FROM ({STAR_JOIN_SQL}) GROUP BY category_l1, category_l2, category_l3"""

ROW_COUNT_GATE_SQL = f"""SELECT 'raw' AS stage, count(*) AS rows, 0::BIGINT AS lower_bound,
  1000000::BIGINT AS upper_bound, count(*) BETWEEN 0 AND 1000000 AS passed FROM shop_events
UNION ALL
SELECT 'gold', count(*), 1, 1000000, count(*) BETWEEN 1 AND 1000000 FROM ({FACT_EVENTS_SQL})"""

BATCH_RUN_ALERTS_SQL = """SELECT run_id, alert FROM (
  SELECT run_id, 'High number of invalid records detected!' AS alert FROM job_runs
    WHERE coalesce(invalid_records, 0) > coalesce(valid_records, 0)
  UNION ALL SELECT run_id, 'High number of duplicate records detected!' FROM job_runs
    WHERE coalesce(duplicate_records, 0) > 100
  UNION ALL SELECT run_id, 'Low data volume detected!' FROM job_runs WHERE coalesce(total_records, 0) < 100
  UNION ALL SELECT run_id, 'Unusually high data volume detected!' FROM job_runs
    WHERE coalesce(total_records, 0) > 1000000
  UNION ALL SELECT run_id, 'Long processing time detected!' FROM job_runs
    WHERE coalesce(processing_time_s, 0) > 3600)"""

ORPHAN_FACTS_SQL = f"""WITH f AS ({FACT_EVENTS_SQL}),
 e AS (SELECT * FROM ({SILVER_SQL}) WHERE event_timestamp < TIMESTAMP '2025-11-16 00:00:00')
SELECT record_hash, 'user' AS dimension, CAST(user_id AS VARCHAR) AS key_value FROM f
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM e WHERE user_id IS NOT NULL)
UNION ALL SELECT record_hash, 'product', CAST(product_id AS VARCHAR) FROM f
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM e WHERE product_id IS NOT NULL)
UNION ALL SELECT record_hash, 'category', CAST(category_id AS VARCHAR) FROM f
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM e WHERE category_id IS NOT NULL)
UNION ALL SELECT record_hash, 'date', strftime(event_date, '%Y-%m-%d') FROM f
  WHERE event_date IS NOT NULL AND event_date NOT IN (SELECT event_date FROM e WHERE event_date IS NOT NULL)"""

EXPORT_EVENTS_TYPED_SQL = f"""SELECT event_time, event_type, product_id, category_id, category_code,
  brand, price, user_id, user_session, ts AS event_ts, CAST(ts AS DATE) AS event_date
FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM shop_events)"""
