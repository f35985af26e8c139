"""Long columns that follow from others are neither shuffled nor stored on the way."""

import re

from clickwise.operators import bronze, gold, silver
from clickwise.plans import warehouse
from clickwise.schemas import EVENT_SCHEMA
from clickwise.sources.tables import write_table

# Made-up events for the test.
EVENTS = [("2025-11-04 10:00:00 UTC", "view", 1, 5, "a.b", "acme", 5.0, 7, "s1"),
          ("2025-11-04 10:00:00 UTC", "cart", 1, 5, "a.b", None, 6.0, 7, "s2"),
          ("2025-11-05 11:00:00 UTC", "purchase", 2, 5, None, "b", 7.5, 8, None)]


def shuffled_columns(df) -> list[set[str]]:
    """The columns that each exchange of the plan moves."""
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [set(re.findall(r"(\w+)#\d+", inputs)) for inputs in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)]


def test_silver_rows_are_shuffled_without_their_hash(spark):
    rows = silver.silver_rows(bronze.bronze_rows(spark.createDataFrame(EVENTS, EVENT_SCHEMA)))
    moved = shuffled_columns(rows)
    assert moved and not any("record_hash" in columns for columns in moved)
    assert {(r.event_type, r.user_session, r.events_in_session) for r in rows.collect()} == {("cart", "s2", 1), ("purchase", None, None)}


def test_stored_silver_has_all_columns_though_the_hash_is_not_in_its_files(spark, scratch):
    spark.createDataFrame(EVENTS, EVENT_SCHEMA).write.parquet(f"{scratch}/shop_events.parquet")
    stored, rows = warehouse.stored_silver(spark, scratch), warehouse.silver_rows(spark, scratch)
    assert stored.columns == rows.columns
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))
    assert "record_hash" not in spark.read.parquet(*stored.inputFiles()).columns


def test_facts_survive_packing_and_are_loaded_without_a_shuffle(spark):
    facts = gold.fact_events(silver.silver_rows(bronze.bronze_rows(spark.createDataFrame(EVENTS, EVENT_SCHEMA))))
    packed = gold.pack_facts(facts)
    assert sorted(map(str, gold.unpack_facts(packed).collect())) == sorted(map(str, facts.collect()))
    fresh = gold.insert_if_absent(None, packed, ["record_hash"], unique=True)
    assert len(shuffled_columns(fresh)) == len(shuffled_columns(packed))
    assert gold.insert_if_absent(packed, packed, ["record_hash"], unique=True).count() == 0


def test_stored_tables_halve_hexadecimal_text(spark, scratch):
    from pyspark.sql import functions as F

    hashes = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("hash")).coalesce(1)
    write_table(hashes, f"{scratch}/hashes")
    sizes = spark.read.format("binaryFile").load(f"{scratch}/hashes/*.parquet").agg(F.sum("length")).first()[0]
    assert sizes < 20_000 * 64 * 0.7
