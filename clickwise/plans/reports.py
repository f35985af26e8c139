"""Reports on shopping, services and features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators import gold
from clickwise.operators.ranks import lowest_covering
from clickwise.plans.releases import feature_history
from clickwise.plans.warehouse import stored_silver
from clickwise.session import use_utc
from clickwise.sources.tables import read_table

#: A parent with a greater share of all calls than one in this many is looked up in each task; there are no more of them than this.
MOST_FREQUENT = 10_000


def price_runs(silver: DataFrame) -> DataFrame:
    """Each price that a product had, from when until when, and the product's events in that time.

    The price at a time is the lowest of the product's rows then, in whole
    cents. Rows without a time or with a price that is no amount are left out.
    """
    cents = F.round("price", 2).try_cast("decimal(10,2)")
    times = (silver.where("event_timestamp is not null").withColumn("price", cents).where("price is not null")
             .groupBy("product_id", "event_timestamp").agg(F.min("price").alias("price"), F.count("*").alias("events")))
    in_order = Window.partitionBy("product_id").orderBy("event_timestamp")
    changed = times.withColumn("new", ~F.col("price").eqNullSafe(F.lag("price").over(in_order)))
    runs = (changed.withColumn("run", F.sum(F.col("new").cast("int")).over(in_order)).groupBy("product_id", "run")
            .agg(F.first("price").alias("price"), F.min("event_timestamp").alias("valid_from"), F.sum("events").alias("events")))
    until = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("run"))
    return runs.select("product_id", "price", "valid_from", until.alias("valid_to"), "events")


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every price of every product in the export, with the time it applied."""
    return price_runs(stored_silver(spark, base_dir))


def outcomes_of_carts(facts: DataFrame) -> DataFrame:
    """What became of each product that a session put in its cart.

    ``purchased`` if it was bought at or after the first time, else
    ``removed`` if it was taken out at or after the last time, else
    ``abandoned``. Facts without a session or time are left out.
    """
    keys = ["user_id", "user_session", "product_id"]
    steps = (facts.where("user_session is not null and event_timestamp is not null")
             .where(F.col("event_type").isin("cart", "purchase", "remove_from_cart"))
             .groupBy(*keys, "event_type", "event_timestamp").agg(F.lit(1)))
    time = lambda kind: F.when(F.col("event_type") == kind, F.col("event_timestamp"))
    carts = (steps.groupBy(*keys).agg(F.min(time("cart")).alias("first_cart_at"), F.max(time("cart")).alias("last_cart_at"),
                                      F.max(time("remove_from_cart")).alias("removed_at"))
             .where("first_cart_at is not null"))
    bought = (steps.where("event_type = 'purchase'").join(carts.select(*keys, "first_cart_at"), keys)
              .where("event_timestamp >= first_cart_at").groupBy(*keys).agg(F.min("event_timestamp").alias("bought_at")))
    removed = F.when(F.col("removed_at") >= F.col("last_cart_at"), F.col("removed_at"))
    outcome = F.when(F.col("bought_at").isNotNull(), "purchased").when(removed.isNotNull(), "removed").otherwise("abandoned")
    return carts.join(bought, keys, "left").select(*keys, "first_cart_at", outcome.alias("outcome"), F.coalesce("bought_at", removed).alias("outcome_at"))


def cart_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes of all carts, with the products' prices."""
    silver = stored_silver(spark, base_dir)
    prices = gold.dim_product(silver).select("product_id", "price")
    return outcomes_of_carts(gold.fact_events(silver)).join(prices, "product_id", "left").select(
        "user_id", "user_session", "product_id", "first_cart_at", "outcome", "outcome_at", "price")


def calls_between(spans: DataFrame) -> DataFrame:
    """The spans whose parent, in the same trace, belongs to another service: caller, callee, hour_start, duration_ns, error.

    A parent with very many children is looked up in each task, so that the
    children don't meet in one.
    """
    link = ["trace_id", "parent_span_id"]
    children = spans.where("parent_span_id is not null").select(
        *link, F.col("service_name").alias("callee"), F.date_trunc("hour", "start_time").alias("hour_start"), "duration_ns",
        (F.col("status_code") == "ERROR").alias("error"))
    parents = spans.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("service_name").alias("caller"))
    often = (children.groupBy(*link).agg(F.count("*").alias("n")).where(F.col("n") > max(100, children.count() // MOST_FREQUENT)).select(*link))
    frequent = F.broadcast(parents.join(F.broadcast(often), link))
    calls = children.join(frequent, link).unionByName(children.join(F.broadcast(often), link, "left_anti").join(parents, link))
    return calls.where("caller != callee").drop(*link)


def service_call_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, which service called which: calls, errors, and the duration that 99% of the calls kept to."""
    use_utc(spark)
    keys = ["hour_start", "caller", "callee"]
    calls = calls_between(read_table(spark, base_dir, "trace_spans"))
    counts = calls.groupBy(*keys).agg(F.count("*").alias("calls"), F.count_if("error").alias("errors"))
    slowest = lowest_covering(calls, keys, "duration_ns", (99, 100))
    return counts.join(slowest, keys).select(*keys, "calls", "errors", (F.col("duration_ns") / 1e6).alias("p99_ms"))


def write_lags(history: DataFrame) -> DataFrame:
    """Per hour of writing, how long after their events feature rows were written, in seconds.

    ``expired_rows`` were out of date by then: over a day late.
    """
    lag = F.unix_micros("created_timestamp") - F.unix_micros("event_timestamp")
    rows = history.where("created_timestamp is not null").select(F.date_trunc("hour", "created_timestamp").alias("write_hour"), lag.alias("lag"))
    seconds = lambda value: F.col(value) / 1e6 if isinstance(value, str) else value / 1e6
    totals = rows.groupBy("write_hour").agg(
        F.count("*").alias("row_count"), seconds(F.min("lag")).alias("min_lag_s"), seconds(F.avg("lag")).alias("avg_lag_s"),
        seconds(F.max("lag")).alias("max_lag_s"), F.count_if(F.col("lag") > 86_400_000_000).alias("expired_rows"))
    shares = [lowest_covering(rows, ["write_hour"], "lag", (p, 100)).select("write_hour", seconds("lag").alias(f"p{p}_lag_s")) for p in (50, 95)]
    return reduce(lambda a, b: a.join(b, "write_hour", "left"), shares, totals).select(
        "write_hour", "row_count", "min_lag_s", "avg_lag_s", "max_lag_s", "p50_lag_s", "p95_lag_s", "expired_rows")


def feature_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """The write lags of the stored feature history."""
    return write_lags(feature_history(spark, base_dir))
