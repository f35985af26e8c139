"""Weekly model releases over the stored feature history, and scoring with what was published.

Each release is trained on what had been written by its date and measured on
the week that follows. Scoring a request takes the release and the features
that were there at its time, so later ones never change its probability.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import model as model_ops
from clickwise.operators.features import features_as_of
from clickwise.operators.store import changes_of_store, known_at
from clickwise.plans.features import score_requests
from clickwise.plans.model import publish, tune_and_fit
from clickwise.schemas import FEATURE_COLUMNS, LABEL
from clickwise.session import run_folder, shared_root, use_utc
from clickwise.sources.tables import latest_version, literal_rows, read_table, write_table, write_version

FIRST_RELEASE, LAST_RELEASE = date(2025, 11, 2), date(2025, 11, 30)
#: Releases that are trained side by side; each alone leaves most cores idle.
AT_ONCE = 5
METRICS = [("model_version", "date"), ("train_rows", "bigint"), ("test_rows", "bigint"), ("positives", "bigint"), ("auc", "double"), ("logloss", "double")]


def feature_history(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "feature_history")


def history_folder(history: DataFrame) -> str:
    """The shared folder for all that is made of this very history."""
    rows, total = history.agg(F.count("*"), F.sum(F.xxhash64(*history.columns).cast("decimal(38,0)"))).first()
    return f"{shared_root(history.sparkSession)}/clickwise/releases/{rows}-{total or 0}"


def first_written(history: DataFrame) -> DataFrame:
    """Rows that differ in their write time only are one row, written at the earliest."""
    return history.groupBy(*FEATURE_COLUMNS).agg(F.min("created_timestamp").alias("created_timestamp"))


def release(rows: DataFrame, day: date, root: str, trials: int) -> tuple[str, DataFrame] | None:
    """Train and measure the version of ``day``; None if what was written before lacks buyers or others."""
    start, end = (F.lit(str(d)).cast("timestamp") for d in (day, day + timedelta(days=7)))
    train = rows.where(F.col("created_timestamp") < start)
    known = train.agg(F.count("*").alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives")).first()
    if known.positives in (0, known.rows):
        return None
    folder = f"{root}/versions/{day}-{uuid.uuid4().hex[:8]}"
    model, vocabulary, small = tune_and_fit(train, folder, trials)
    test = rows.where((F.col("created_timestamp") >= start) & (F.col("event_timestamp") >= start) & (F.col("event_timestamp") < end))
    label = F.when(F.col(LABEL) == 1, 1).otherwise(0)
    scored = write_table(model_ops.predict(model, model_ops.encode(test.withColumn(LABEL, label), vocabulary, broadcast=small))
                         .select(LABEL, "prob"), f"{folder}/work/scored")
    quality = model_ops.evaluate(scored).first()
    positives = scored.where(F.col(LABEL) == 1).count()
    row = (str(day), known.rows, quality.rows, positives, quality.auc, quality.logloss)
    return folder, write_table(literal_rows(rows.sparkSession, METRICS, [row]), f"{folder}/metrics")


def weekly_model_backtest(spark: SparkSession, base_dir: str, model_root: str | None = None, trials: int = 3,
                          first: date = FIRST_RELEASE, last: date = LAST_RELEASE) -> DataFrame:
    """Publish a version each Sunday from ``first`` to ``last`` and measure it on the next seven days.

    One row per version: rows it was trained on, rows and buyers it was tested
    on, ROC area and log loss.
    """
    history = feature_history(spark, base_dir)
    model_root = model_root or f"{history_folder(history)}/models"
    rows = write_table(first_written(history), f"{run_folder(spark, 'backtest')}/rows")
    days = [first + timedelta(days=7 * k) for k in range((last - first).days // 7 + 1)]
    with ThreadPoolExecutor(AT_ONCE) as pool:
        made = list(pool.map(inheritable_thread_target(spark)(lambda day: release(rows, day, model_root, trials)), days))
    published = [(str(day), version) for day, version in zip(days, made) if version]
    for day, (folder, _) in published:
        publish(spark, model_root, folder, day)
    if not published:
        return literal_rows(spark, METRICS, [])
    return spark.read.parquet(*[f"{folder}/metrics" for _, (folder, _) in published])


def score_as_published(requests: DataFrame, store: DataFrame, model_root: str, out_dir: str) -> DataFrame:
    """Score requests with the saved versions and stored features of their time; trains nothing.

    ``store`` has the online store's changes. Writes the scores to ``out_dir``
    and returns them: a request before the first version has no probability.
    """
    spark = requests.sparkSession
    listed = spark.read.parquet(f"{model_root}/current/versions").groupBy("mark").agg(F.max_by("folder", "version").alias("folder"))
    versions = {row.mark: row.folder for row in listed.orderBy("mark").collect()}  # one a week
    dates = F.array(*[F.lit(day).cast("date") for day in versions])
    version = F.array_max(F.filter(dates, lambda day: day.cast("timestamp") <= F.col("request_time")))
    held = write_table(known_at(requests.select("request_id", "user_id", "product_id", "request_time"), store)
                       .withColumn("model_version", version), f"{out_dir}/features", partition_by=["model_version"])
    columns = ["request_id", "user_id", "product_id", "model_version", "has_features"]
    scores = held.where("model_version is null").select(*columns, F.lit(None).cast("double").alias("prob"))
    for day, folder in versions.items():
        model, vocabulary = model_ops.load_bundle(spark, folder)
        small = model_ops.vocabulary_fits_broadcast(vocabulary)
        rows = model_ops.prepare_scoring(held.where(F.col("model_version") == F.lit(day).cast("date")), vocabulary, broadcast=small)
        scores = scores.unionByName(model_ops.predict(model, rows).select(*columns, "prob"))
    return write_table(scores.withColumn("model_version", F.col("model_version").cast("date")), f"{out_dir}/scores")


def published_model_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's purchase probability by the version and features of its time.

    The versions and the online store of this history are made at the first
    call, if the weekly job hasn't yet, and only read from then on.
    """
    history = feature_history(spark, base_dir)
    root = history_folder(history)
    if latest_version(spark, f"{root}/models/current") is None:
        weekly_model_backtest(spark, base_dir, f"{root}/models")
    if latest_version(spark, f"{root}/store") is None:
        write_version(changes_of_store(history), f"{root}/store")
    store = spark.read.parquet(f"{root}/store/{latest_version(spark, f'{root}/store').folder}")
    return score_as_published(score_requests(spark, base_dir), store, f"{root}/models", run_folder(spark, "published_scores"))


def online_feature_coverage(spark: SparkSession, base_dir: str, ttl: str = "1 day") -> DataFrame:
    """Per day, how many requests found fresh, expired or no features in the store.

    ``late`` counts those of the last two kinds that only missed fresh
    features because these were written after the request.
    """
    history = feature_history(spark, base_dir)
    requests = score_requests(spark, base_dir)
    held = known_at(requests.select("request_id", "user_id", "product_id", "request_time"), history)
    # Where the store held nothing fresh, a row of the last day can only have been written later.
    in_time = features_as_of(requests, history).select("request_id", F.col("feature_time").isNotNull().alias("happened"))
    fresh = F.col("has_features") & (F.col("event_timestamp") >= F.col("request_time") - F.expr(f"INTERVAL {ttl}"))
    state = F.when(fresh, "fresh").when(F.col("has_features"), "expired").otherwise("missing")
    rows = held.withColumn("state", state).join(in_time, "request_id").withColumn("request_date", F.to_date("request_time"))
    return rows.groupBy("request_date").agg(
        F.count("*").alias("requests"), *[F.count_if(F.col("state") == s).alias(s) for s in ("fresh", "expired", "missing")],
        F.count_if((F.col("state") != "fresh") & F.col("happened")).alias("late"))
