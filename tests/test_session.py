"""Job tables go below the session's shared folder, one fresh folder per run."""

from clickwise.session import run_folder, shared_root, use_utc


def test_shared_root_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = shared_root(spark)
    assert configured and root == configured.rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/clickwise/job/")


def test_utc_is_pinned(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
