"""Vocabulary, encoding, holdout, evaluation and the saved bundle."""

import math

from pyspark.sql import functions as F

from clickwise.operators import model as m
from clickwise.plans import model as mp


def test_vocabulary_and_encoding(spark):
    fit = spark.createDataFrame([("b", 3), ("a", 10), (None, 1), ("b", 2)],
                                "brand string, event_weekday int")
    voc = m.fit_vocabulary(fit, ["brand", "event_weekday"])
    got = {(r["feature"], r["value"]): r["idx"] for r in voc.collect()}
    assert got == {("brand", "a"): 0, ("brand", "b"): 1, ("event_weekday", "1"): 0,
                   ("event_weekday", "2"): 1, ("event_weekday", "3"): 2,
                   ("event_weekday", "10"): 3}
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "id int, brand string")
    enc = {r["id"]: r["brand_idx"] for r in m.encode(rows, voc, ["brand"]).collect()}
    assert enc == {1: 0, 2: 1, 3: -1, 4: -1}


def test_holdout_is_reproducible(spark):
    rows = spark.range(20000).select(F.col("id").alias("user_id"), F.lit(1).alias("product_id"),
                                     F.current_timestamp().alias("event_timestamp"),
                                     F.lit("s").alias("user_session"))
    rows = rows.withColumn("event_timestamp", F.timestamp_seconds(F.col("user_id")))
    a = m.holdout(rows, 0.3, 7)
    share = a.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert abs(share - 0.3) <= 0.02
    b = m.holdout(rows, 0.3, 7)
    assert a.exceptAll(b).count() == 0
    doubled = m.holdout(rows.unionByName(rows), 0.3, 7)
    assert doubled.groupBy("user_id").agg(F.countDistinct("is_test").alias("n")) \
        .filter("n > 1").count() == 0


def test_evaluation_matches_brute_force(spark):
    data = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.2), (0, 0.7), (1, 0.1), (0, 0.0)]
    df = spark.createDataFrame(data, "is_purchased int, prob double")
    got = m.evaluate(df).first()
    pos = [p for y, p in data if y == 1]
    neg = [p for y, p in data if y == 0]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    clip = [min(max(p, 1e-15), 1 - 1e-15) for _, p in data]
    ll = -sum(y * math.log(p) + (1 - y) * math.log(1 - p)
              for (y, _), p in zip(data, clip)) / len(data)
    assert math.isclose(got["auc"], auc, rel_tol=1e-9)
    assert math.isclose(got["logloss"], ll, rel_tol=1e-9)
    assert math.isclose(got["error_rate"], sum((p > 0.5) != y for y, p in data) / len(data))
    one_class = spark.createDataFrame([(1, 0.5)], "is_purchased int, prob double")
    assert m.evaluate(one_class).first()["auc"] is None


def test_bundle_round_trip_and_scoring(spark, sf001, scratch):
    split = mp.split_history(spark, sf001, scratch)
    model, voc, small = mp.fit_bundle(split, f"{scratch}/bundle")
    scored = mp.holdout_predictions(split, model, voc, small)
    loaded, loaded_voc = m.load_bundle(spark, f"{scratch}/bundle")
    again = mp.holdout_predictions(split, loaded, loaded_voc, small)
    key = ["user_id", "product_id", "event_timestamp", "user_session"]
    diff = scored.join(again.withColumnRenamed("prob", "p2"), key).filter("abs(prob - p2) > 1e-12")
    assert diff.count() == 0
    probs = mp.batch_purchase_scoring(spark, sf001)
    n = spark.read.parquet(f"{sf001}/score_requests.parquet").count()
    assert probs.count() == n
    assert probs.filter("prob is null or prob < 0 or prob > 1").count() == 0
    assert probs.filter("user_id is null and has_features").count() == 0


def test_streaming_scoring_matches_batch(spark, sf001, scratch):
    streamed = mp.streaming_purchase_scoring(spark, sf001, work_dir=scratch)
    batch = mp.score(mp.feature_plans.score_requests(spark, sf001),
                     spark.read.parquet(f"{scratch}/snapshot"),
                     *m.load_bundle(spark, f"{scratch}/bundle"), True)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_step_size_changes_the_probabilities(spark):
    rows = spark.range(400).select(*[(F.col("id") % 2).alias(c) for c in m.encoded_columns()], (F.col("id") % 4 < 3).cast("int").alias("is_purchased"))
    spread = {}
    for step in (1e-4, 0.3, 1.0):
        model = m.train(rows, {"stepSize": step, "subsamplingRate": 1.0, "featureSubsetStrategy": "all"})
        low, high = m.predict(model, rows).agg(F.min("prob"), F.max("prob")).first()
        spread[step] = max(abs(low - 0.5), abs(high - 0.5))
    assert spread[1e-4] < 0.001 < 0.05 < spread[0.3] < spread[1.0] - 0.05


def test_with_a_full_step_probabilities_are_those_of_mllib(spark):
    rows = spark.range(300).select(*[((F.col("id") * k) % 7).alias(c) for k, c in enumerate(m.encoded_columns(), 1)], (F.col("id") % 3 == 0).cast("int").alias("is_purchased"))
    model = m.train(rows, {"stepSize": 1.0, "maxIter": 3})
    first = m.predict(model, rows).select("prob").collect()
    second = model.transform(rows.withColumn("is_purchased", F.col("is_purchased").cast("double"))).select("probability").collect()
    assert all(math.isclose(a.prob, b.probability[1], rel_tol=1e-9) for a, b in zip(first, second))
