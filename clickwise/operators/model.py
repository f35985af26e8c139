"""Purchase model: vocabulary, encoding, holdout, training, tuning, scoring.

Categorical features are numbered by a vocabulary table (sorted distinct
values from 0, -1 for null or unseen), the same encoder at training and
scoring time. The classifier is MLlib's gradient-boosted trees, fitted
distributed over the encoded rows; evaluation is one aggregation plus
MLlib's exact ROC area.
"""

from __future__ import annotations

import math
import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from clickwise.sources.tables import literal_rows

# Vocabularies with at most this many entries are broadcast to the encoder.
VOCABULARY_BROADCAST_LIMIT = 1_000_000
NUMERIC_CATEGORICALS = {"event_weekday"}

# Default booster settings: one round of depth-1 trees, step 0.3, 80% row
# and feature sampling.
DEFAULT_PARAMS = {"maxDepth": 1, "stepSize": 0.3, "subsamplingRate": 0.8,
                  "featureSubsetStrategy": "0.8", "minInstancesPerNode": 1,
                  "minInfoGain": 0.0, "maxIter": 1}

# Search ranges: depth 3 to 5, step size log-uniform 1e-4 to 0.1, minimum
# rows per node 1 to 5, row sampling 0.5 to 1, feature sampling 0.5 to 1,
# minimum loss reduction ("gamma") 0 to 1.
SEARCH_SPACE = {"maxDepth": (3, 5), "stepSize": (1e-4, 1e-1), "minInstancesPerNode": (1, 5),
                "subsamplingRate": (0.5, 1.0), "featureSubsetStrategy": (0.5, 1.0),
                "gamma": (0.0, 1.0)}

FEATURE_VECTOR = "features"
INDEX_SUFFIX = "_idx"


def encoded_columns() -> list[str]:
    return NUMERIC_FEATURES + [c + INDEX_SUFFIX for c in CATEGORICAL_FEATURES]


def fit_vocabulary(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(feature, value, idx): distinct non-null values numbered from 0.

    Text sorts by code point, weekday numerically; ``value`` is the text
    form. Distinct values are found with a partial aggregation; the
    numbering window sees one feature's distinct values only.
    """
    columns = columns or CATEGORICAL_FEATURES
    parts = []
    for c in columns:
        numeric = c in NUMERIC_CATEGORICALS
        parts.append(rows.select(F.col(c)).filter(F.col(c).isNotNull()).distinct().select(
            F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"),
            (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("_num")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    w = Window.partitionBy("feature").orderBy(F.col("_num"), F.col("value"))
    return union.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def encode(rows: DataFrame, vocabulary: DataFrame, columns: list[str] | None = None,
           broadcast: bool = False) -> DataFrame:
    """Add ``<column>_idx`` for each categorical column: the vocabulary
    index of the exact value, -1 when null or unseen.

    Pass ``broadcast=True`` only for a vocabulary whose size has been
    checked (see ``vocabulary_fits_broadcast``).
    """
    columns = columns or CATEGORICAL_FEATURES
    out = rows
    for c in columns:
        voc = vocabulary.filter(F.col("feature") == F.lit(c)).select(
            F.col("value").alias(f"_v_{c}"), F.col("idx").alias(c + INDEX_SUFFIX))
        voc = F.broadcast(voc) if broadcast else voc
        out = (out.join(voc, out[c].cast("string") == voc[f"_v_{c}"], "left")
               .drop(f"_v_{c}")
               .withColumn(c + INDEX_SUFFIX, F.coalesce(F.col(c + INDEX_SUFFIX), F.lit(-1))))
    return out


def vocabulary_fits_broadcast(vocabulary: DataFrame,
                              limit: int = VOCABULARY_BROADCAST_LIMIT) -> bool:
    """True when the (stored) vocabulary has at most ``limit`` entries."""
    return vocabulary.count() <= limit


def holdout(rows: DataFrame, test_size: float = 0.3, seed: int = 42,
            identity: list[str] | None = None) -> DataFrame:
    """Add ``is_test``: a seeded hash of the row identity below ``test_size``.

    Deterministic for the same input and seed, no shuffle, and rows with the
    same identity always fall on the same side.
    """
    identity = identity or ["user_id", "product_id", "event_timestamp", "user_session"]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]), F.lit(1_000_000))
    return rows.withColumn("is_test", bucket < F.lit(int(round(test_size * 1_000_000))))


def prepare_scoring(rows: DataFrame, vocabulary: DataFrame, broadcast: bool = False) -> DataFrame:
    """Coerce missing or bad numbers to 0 and encode the categorical features."""
    clean = rows.withColumns({
        "price": F.coalesce(F.nanvl(F.col("price").cast("double"), F.lit(0.0)), F.lit(0.0)),
        "activity_count": F.coalesce(F.col("activity_count").cast("bigint"), F.lit(0)),
    })
    return encode(clean, vocabulary, broadcast=broadcast)


def classifier(params: dict | None = None, seed: int = 42) -> Pipeline:
    """Assembler plus boosted-tree classifier with ``params`` over defaults."""
    settings = dict(DEFAULT_PARAMS)
    settings.update(params or {})
    gbt = GBTClassifier(featuresCol=FEATURE_VECTOR, labelCol=LABEL, seed=seed,
                        maxIter=int(settings["maxIter"]), maxDepth=int(settings["maxDepth"]),
                        stepSize=float(settings["stepSize"]),
                        subsamplingRate=float(settings["subsamplingRate"]),
                        featureSubsetStrategy=str(settings["featureSubsetStrategy"]),
                        minInstancesPerNode=int(settings["minInstancesPerNode"]),
                        minInfoGain=float(settings["minInfoGain"]))
    assembler = VectorAssembler(inputCols=encoded_columns(), outputCol=FEATURE_VECTOR,
                                handleInvalid="keep")
    return Pipeline(stages=[assembler, gbt])


def train(encoded: DataFrame, params: dict | None = None, seed: int = 42,
          rows: int | None = None) -> PipelineModel:
    """Fit the classifier on encoded rows carrying the label.

    A ``gamma`` setting is a minimum loss reduction summed over the rows of
    a split, while MLlib's ``minInfoGain`` is a per-row average, so gamma is
    divided by the number of training rows (``rows`` if known, else counted).
    """
    data = encoded.withColumn(LABEL, F.col(LABEL).cast("double"))
    params = dict(params or {})
    if "gamma" in params:
        gamma = float(params.pop("gamma"))
        params["minInfoGain"] = gamma / max(rows if rows is not None else data.count(), 1)
    return classifier(params, seed).fit(data)


def predict(model: PipelineModel, encoded: DataFrame) -> DataFrame:
    """Add ``prob``, the predicted purchase probability.

    MLlib scales all trees but the first by the step size. It counts for the
    first one too here, so that a small step stays close to even odds.
    """
    booster = model.stages[-1]
    first = booster.trees[0].setFeaturesCol(FEATURE_VECTOR).setPredictionCol("_first")
    scored = first.transform(model.transform(encoded))
    margin = vector_to_array("rawPrediction")[1] - (1 - booster.getStepSize()) * F.col("_first")
    return scored.withColumn("prob", 1 / (1 + F.exp(-2 * margin))).drop(
        FEATURE_VECTOR, "rawPrediction", "probability", "prediction", "_first")


def evaluate(scored: DataFrame, label: str = LABEL, prob: str = "prob") -> DataFrame:
    """One row: rows, log loss, error rate, RMSE, MAE and ROC area.

    The loss metrics are one aggregation. The ROC area is MLlib's exact
    computation (no binning), in which tied scores count half; it is null
    when one class is absent.
    """
    p = F.least(F.greatest(F.col(prob), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col(label).cast("double")
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("logloss"),
        F.avg(((F.col(prob) > 0.5).cast("double") != y).cast("double")).alias("error_rate"),
        F.sqrt(F.avg((F.col(prob) - y) ** 2)).alias("rmse"),
        F.avg(F.abs(F.col(prob) - y)).alias("mae"),
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    first = stats.first()
    auc = None
    if first["_pos"] and first["_neg"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=prob, labelCol=label,
                                                  metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(scored.withColumn(label, y)))
    return stats.select("rows", "logloss", "error_rate", "rmse", "mae",
                        F.lit(auc).cast("double").alias("auc"))


def sample_params(trials: int, seed: int = 42) -> list[dict]:
    """``trials`` seeded draws from the search space."""
    rng = random.Random(seed)
    draws = []
    for _ in range(trials):
        lo, hi = SEARCH_SPACE["stepSize"]
        draws.append({
            "maxDepth": rng.randint(*SEARCH_SPACE["maxDepth"]),
            "stepSize": math.exp(rng.uniform(math.log(lo), math.log(hi))),
            "minInstancesPerNode": rng.randint(*SEARCH_SPACE["minInstancesPerNode"]),
            "subsamplingRate": rng.uniform(*SEARCH_SPACE["subsamplingRate"]),
            "featureSubsetStrategy": f"{rng.uniform(*SEARCH_SPACE['featureSubsetStrategy']):.3f}",
            "gamma": rng.uniform(*SEARCH_SPACE["gamma"]),
            "maxIter": 1,
        })
    return draws


def tune(train_rows: DataFrame, valid_rows: DataFrame, trials: int = 3,
         seed: int = 42) -> DataFrame:
    """Fit each sampled setting on ``train_rows`` and score RMSE on
    ``valid_rows``; returns the trials table ordered by RMSE (best first).

    Each fit is a distributed MLlib job; the loop runs over settings, not
    over data.
    """
    rows = []
    n_train = train_rows.count()
    for i, params in enumerate(sample_params(trials, seed)):
        model = train(train_rows, params, seed, rows=n_train)
        metric = evaluate(predict(model, valid_rows)).first()
        rows.append((i, params["maxDepth"], params["stepSize"], params["minInstancesPerNode"],
                     params["subsamplingRate"], params["featureSubsetStrategy"],
                     params["gamma"], metric["rmse"], metric["auc"]))
    columns = [("trial", "int"), ("maxDepth", "int"), ("stepSize", "double"),
               ("minInstancesPerNode", "int"), ("subsamplingRate", "double"),
               ("featureSubsetStrategy", "string"), ("gamma", "double"), ("rmse", "double"),
               ("auc", "double")]
    return literal_rows(train_rows.sparkSession, columns, rows).orderBy("rmse", "trial")


def best_params(trials: DataFrame) -> dict:
    """Settings of the lowest-RMSE trial."""
    best = trials.orderBy("rmse", "trial").first()
    return {"maxDepth": best["maxDepth"], "stepSize": best["stepSize"],
            "minInstancesPerNode": best["minInstancesPerNode"],
            "subsamplingRate": best["subsamplingRate"],
            "featureSubsetStrategy": best["featureSubsetStrategy"],
            "gamma": best["gamma"], "maxIter": 1}


def save_bundle(model: PipelineModel, vocabulary: DataFrame, path: str) -> None:
    """Store model and vocabulary together under one folder."""
    model.write().overwrite().save(f"{path}/model")
    vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")


def load_bundle(spark, path: str) -> tuple[PipelineModel, DataFrame]:
    return PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/vocabulary")
