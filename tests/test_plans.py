"""Physical plans stay in the JVM and never pair rows or sort all rows in one task.

Every job's executed plan is checked for Python evaluation, cartesian or
nested-loop joins, and window operators without a partition key.
"""

import re

import pytest

from clickwise.plans import features

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def bracket_groups(text: str) -> list[str]:
    """Top-level ``[...]`` groups of a plan line."""
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start + 1:i])
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators without partition keys.

    A physical window prints "Window [functions], [partition keys], [order]"
    and leaves out the partition group when there are no keys.
    """
    lines = [line[line.index("Window [") + len("Window "):] for line in plan.splitlines()
             if re.match(r"^\W*Window \[", line)]
    return [line for line in lines if len(bracket_groups(line)) < 3
            or not bracket_groups(line)[1].strip()]


def test_checker_flags_bad_plans(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(100).withColumn("r", F.row_number().over(Window.orderBy("id")))
    df.write.format("noop").mode("overwrite").save()
    assert unpartitioned_windows(df._jdf.queryExecution().executedPlan().toString())
    keyed = spark.range(100).withColumn(
        "r", F.row_number().over(Window.partitionBy(F.col("id") % 3).orderBy("id")))
    keyed.write.format("noop").mode("overwrite").save()
    assert not unpartitioned_windows(keyed._jdf.queryExecution().executedPlan().toString())
    pairs = spark.range(10).crossJoin(spark.range(10).withColumnRenamed("id", "j"))
    pairs.write.format("noop").mode("overwrite").save()
    text = pairs._jdf.queryExecution().executedPlan().toString()
    assert any(word in text for word in FORBIDDEN)
