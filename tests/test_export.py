"""Export formats and the typed, date-partitioned copy."""

from pyspark.sql import functions as F

from clickwise.plans import warehouse as wh
from clickwise.sources import export


def test_csv_round_trip(spark, sf001, scratch):
    events = wh.raw_events(spark, sf001)
    export.write_events(events, f"{scratch}/csv", "csv")
    back = export.read_events(spark, f"{scratch}/csv", "csv")
    assert back.schema == events.schema
    # CSV cannot tell an empty string from null, so compare with blanks as null.
    blanks = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
              if t == "string" else F.col(c) for c, t in events.dtypes]
    want = events.select(*blanks)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_typed_export_reads_back(spark, sf001, scratch):
    out = wh.export_events_typed(spark, sf001, out_path=f"{scratch}/typed")
    events = wh.raw_events(spark, sf001)
    assert out.count() == events.count()
    assert out.drop("event_ts", "event_date").exceptAll(events).count() == 0
    nulls = out.filter("event_date is null").count()
    assert nulls == out.filter("event_ts is null").count() > 0
    parts = spark.read.parquet(f"{scratch}/typed").select("event_date").distinct().count()
    assert parts > 1


def test_typed_export_matches_sql(spark, sf001, scratch):
    from oracle import assert_same
    assert_same(wh.export_events_typed(spark, sf001, out_path=f"{scratch}/t"), sf001,
                wh.EXPORT_EVENTS_TYPED_SQL)
