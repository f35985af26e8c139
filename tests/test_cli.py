"""Job names resolve to plan functions of (spark, base_dir)."""

import inspect

import pytest

from clickwise.__main__ import resolve


def test_resolves_plan_functions():
    fn = resolve("warehouse.category_performance")
    assert list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]


@pytest.mark.parametrize("name", ["nowhere.job", "warehouse", "warehouse._missing",
                                  "warehouse.no_such_job"])
def test_rejects_unknown_jobs(name):
    with pytest.raises(SystemExit):
        resolve(name)


def test_scale_settings():
    from clickwise.session import scale_settings
    small = scale_settings(10 * 1024 ** 2, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = scale_settings(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
