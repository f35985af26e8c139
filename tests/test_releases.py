"""Weekly versions: what they learn from, and scoring that later versions don't change."""

from datetime import date

from pyspark.sql import functions as F

from clickwise.operators.store import changes_of_store
from clickwise.plans import releases
from clickwise.plans.features import score_requests


def test_versions_are_published_and_earlier_scores_stay(spark, sf001, scratch):
    history = releases.feature_history(spark, sf001)
    rows = releases.first_written(history)
    root, store = f"{scratch}/models", changes_of_store(history)
    first = releases.weekly_model_backtest(spark, sf001, root, trials=1, last=date(2025, 11, 9)).collect()
    early = releases.score_as_published(score_requests(spark, sf001), store, root, f"{scratch}/early")
    later = releases.weekly_model_backtest(spark, sf001, root, trials=1, first=date(2025, 11, 16), last=date(2025, 11, 16)).collect()
    late = releases.score_as_published(score_requests(spark, sf001), store, root, f"{scratch}/late")
    for version in first + later:
        day = F.lit(str(version.model_version)).cast("timestamp")
        test = rows.where((F.col("created_timestamp") >= day) & (F.col("event_timestamp") >= day) & (F.col("event_timestamp") < day + F.expr("INTERVAL 7 DAYS")))
        assert version.train_rows == rows.where(F.col("created_timestamp") < day).count()
        assert (version.test_rows, version.positives) == (test.count(), test.where("is_purchased = 1").count())
        assert 0 <= version.auc <= 1 and version.logloss > 0
    before = "request_id in (select request_id from asked where request_time < '2025-11-16')"
    score_requests(spark, sf001).createOrReplaceTempView("asked")
    assert late.where(before).exceptAll(early.where(before)).isEmpty()
    assert late.count() == score_requests(spark, sf001).count() == late.select("request_id").distinct().count()
    assert late.where("model_version is null and prob is not null or prob not between 0 and 1").isEmpty()
    asked = spark.table("asked").join(late, "request_id")
    newest = F.greatest(*[F.when(F.col("request_time") >= F.lit(d).cast("timestamp"), F.lit(d).cast("date")) for d in ("2025-11-02", "2025-11-09", "2025-11-16")])
    published = {v.model_version for v in first + later}
    assert len(published) < 3 or asked.where(~newest.eqNullSafe(F.col("model_version"))).isEmpty()
