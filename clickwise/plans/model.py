"""Model jobs: vocabulary, encoding, training, tuning, evaluation, scoring.

Training reads the feature history (the rows of the feature store), holds
out a reproducible test side, fits the vocabulary and the booster on the
training side and saves both as one bundle. Scoring joins requests to the
latest feature snapshot, prepares the rows with the bundle's vocabulary and
applies the model, in batch or as a stream.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import features as feature_ops
from clickwise.operators import model as model_ops
from clickwise.plans import features as feature_plans
from clickwise.schemas import FEATURE_COLUMNS, LABEL, ONLINE_FEATURES
from clickwise.session import run_folder
from clickwise.sources.messages import table_glob
from clickwise.sources.tables import commit_version, write_table
from clickwise.streaming.sinks import read_batches, run_to_end, write_batch

IDENTITY = ["user_id", "product_id", "event_timestamp", "user_session"]
TEST_SIZE = 0.3
SEED = 42


def fit_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabulary of the four categorical features over the training set."""
    return model_ops.fit_vocabulary(feature_plans.training_set(spark, base_dir))


def encode_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabulary indices of each scoring request's looked-up features."""
    vocabulary = fit_vocabulary(spark, base_dir)
    looked_up = feature_plans.lookup_features(spark, base_dir)
    encoded = model_ops.encode(looked_up, vocabulary)
    return encoded.select("request_id", *[c + model_ops.INDEX_SUFFIX
                                          for c in model_ops.CATEGORICAL_FEATURES])


def prepare_scoring_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Looked-up features with numbers coerced to 0 and categories encoded."""
    vocabulary = fit_vocabulary(spark, base_dir)
    prepared = model_ops.prepare_scoring(feature_plans.lookup_features(spark, base_dir),
                                         vocabulary)
    return prepared.select("request_id", *model_ops.encoded_columns())


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows with a reproducible 30% test side."""
    rows = model_ops.holdout(feature_plans.feature_rows(spark, base_dir), TEST_SIZE, SEED)
    return rows.select(*IDENTITY, "is_test")


def split_history(spark: SparkSession, base_dir: str, work_dir: str,
                  history: DataFrame | None = None) -> DataFrame:
    """Feature history with ``is_test``, stored once for the fits that follow."""
    history = feature_plans.feature_rows(spark, base_dir) if history is None else history
    rows = model_ops.holdout(history, TEST_SIZE, SEED)
    return write_table(rows.select(*FEATURE_COLUMNS, "is_test"), f"{work_dir}/split")


def fit_bundle(split: DataFrame, bundle_dir: str, params: dict | None = None):
    """Fit vocabulary and booster on the training side; save the bundle."""
    train_side = split.filter(~F.col("is_test"))
    vocabulary = write_table(model_ops.fit_vocabulary(train_side), f"{bundle_dir}/vocabulary")
    small = model_ops.vocabulary_fits_broadcast(vocabulary)
    encoded = model_ops.encode(train_side, vocabulary, broadcast=small)
    model = model_ops.train(encoded, params, SEED)
    model.write().overwrite().save(f"{bundle_dir}/model")
    return model, vocabulary, small


def holdout_predictions(split: DataFrame, model, vocabulary: DataFrame, small: bool) -> DataFrame:
    test_side = split.filter(F.col("is_test"))
    return model_ops.predict(model, model_ops.encode(test_side, vocabulary, broadcast=small))


def purchase_model_train(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Train with default settings; predictions for the test side."""
    work_dir = work_dir or run_folder(spark, "model")
    split = split_history(spark, base_dir, work_dir)
    model, vocabulary, small = fit_bundle(split, f"{work_dir}/bundle")
    scored = holdout_predictions(split, model, vocabulary, small)
    return scored.select("user_id", "product_id", "event_timestamp", LABEL, "prob")


def model_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of the default model's test-side probabilities."""
    return model_ops.evaluate(purchase_model_train(spark, base_dir))


def hyperparameter_search(spark: SparkSession, base_dir: str, trials: int = 3,
                          work_dir: str | None = None) -> DataFrame:
    """Trials of sampled settings ordered by test-side RMSE."""
    work_dir = work_dir or run_folder(spark, "tuning")
    split = split_history(spark, base_dir, work_dir)
    train_side = split.filter(~F.col("is_test"))
    vocabulary = write_table(model_ops.fit_vocabulary(train_side), f"{work_dir}/vocabulary")
    small = model_ops.vocabulary_fits_broadcast(vocabulary)
    enc_train = write_table(model_ops.encode(train_side, vocabulary, broadcast=small),
                            f"{work_dir}/train")
    enc_test = write_table(model_ops.encode(split.filter(F.col("is_test")), vocabulary,
                                            broadcast=small), f"{work_dir}/test")
    return model_ops.tune(enc_train, enc_test, trials, SEED)


def tune_and_fit(rows: DataFrame, folder: str, trials: int = 3):
    """Search settings on a part of ``rows`` held out for that, then fit on all of them.

    Stores the trials, ordered by RMSE, and the bundle in ``folder``.
    """
    parts = write_table(model_ops.holdout(rows.select(*FEATURE_COLUMNS), TEST_SIZE, SEED + 1), f"{folder}/work/parts")
    vocabulary = write_table(model_ops.fit_vocabulary(parts.filter(~F.col("is_test"))), f"{folder}/work/vocabulary")
    small = model_ops.vocabulary_fits_broadcast(vocabulary)
    encoded = write_table(model_ops.encode(parts, vocabulary, broadcast=small), f"{folder}/work/encoded")
    found = model_ops.tune(encoded.filter(~F.col("is_test")), encoded.filter(F.col("is_test")), trials, SEED)
    best = model_ops.best_params(write_table(found, f"{folder}/trials"))
    return fit_bundle(parts.withColumn("is_test", F.lit(False)), folder, best)


def publish(spark: SparkSession, model_root: str, folder: str, name: str) -> None:
    """Point ``current`` at the complete version ``name``, stored in ``folder``.

    The pointer is a list that only grows, so it is never missing or half written.
    """
    commit_version(spark, f"{model_root}/current", folder, name)


def weekly_model_training(spark: SparkSession, base_dir: str, model_root: str | None = None,
                          trials: int = 3) -> DataFrame:
    """Tune, fit the final model, publish the bundle as the current version.

    Settings are chosen on a part of the training side, so the test side
    measures rows that had no influence. Stores the trials, the bundle and its
    test-side metrics under ``model_root/versions/<id>``; returns the metrics.
    """
    model_root = model_root or run_folder(spark, "models")
    version = str(int(time.time() * 1000))
    folder = f"{model_root}/versions/{version}"
    split = split_history(spark, base_dir, f"{folder}/work")
    model, vocabulary, small = tune_and_fit(split.filter(~F.col("is_test")), folder, trials)
    metrics = write_table(model_ops.evaluate(holdout_predictions(split, model, vocabulary, small)), f"{folder}/metrics")
    publish(spark, model_root, folder, version)
    return metrics


def scoring_rows(requests: DataFrame, snapshot: DataFrame, vocabulary: DataFrame,
                 small: bool) -> DataFrame:
    """Requests joined to the snapshot (``has_features``) and prepared."""
    feats = snapshot.select("user_id", "product_id", *ONLINE_FEATURES,
                            F.lit(True).alias("has_features"))
    joined = (requests.select("request_id", "user_id", "product_id")
              .join(feats, ["user_id", "product_id"], "left")
              .withColumn("has_features", F.coalesce("has_features", F.lit(False))))
    return model_ops.prepare_scoring(joined, vocabulary, broadcast=small)


def score(requests: DataFrame, snapshot: DataFrame, model, vocabulary: DataFrame,
          small: bool) -> DataFrame:
    scored = model_ops.predict(model, scoring_rows(requests, snapshot, vocabulary, small))
    return scored.select("request_id", "user_id", "product_id", "has_features", "prob")


def bundle_and_snapshot(spark: SparkSession, base_dir: str, work_dir: str):
    """Train a bundle and store the latest-feature snapshot from one pass
    over the feature history (stored split, snapshot derived from it)."""
    split = split_history(spark, base_dir, work_dir)
    model, vocabulary, small = fit_bundle(split, f"{work_dir}/bundle")
    snapshot = write_table(feature_ops.latest_features(split.select(*FEATURE_COLUMNS)),
                           f"{work_dir}/snapshot")
    return model, vocabulary, small, snapshot


def batch_purchase_scoring(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """A purchase probability for every scoring request."""
    work_dir = work_dir or run_folder(spark, "scoring")
    model, vocabulary, small, snapshot = bundle_and_snapshot(spark, base_dir, work_dir)
    return score(feature_plans.score_requests(spark, base_dir), snapshot, model, vocabulary, small)


def streaming_purchase_scoring(spark: SparkSession, base_dir: str,
                               work_dir: str | None = None) -> DataFrame:
    """Score requests read as a stream against a static snapshot."""
    work_dir = work_dir or run_folder(spark, "stream_scoring")
    model, vocabulary, small, snapshot = bundle_and_snapshot(spark, base_dir, work_dir)
    schema = feature_plans.score_requests(spark, base_dir).schema
    stream = spark.readStream.schema(schema).parquet(table_glob(base_dir, "score_requests"))
    scored = score(stream, snapshot, model, vocabulary, small)
    query = (scored.writeStream.foreachBatch(lambda b, i: write_batch(b, f"{work_dir}/scores", i))
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_batches(spark, f"{work_dir}/scores")
