"""Helpers for higher-order array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(bound: Column, body) -> Column:
    """``body(bound)`` with ``bound`` evaluated once.

    Spark does not share common subexpressions inside higher-order lambdas
    or conditional branches, so a value used several times would be
    recomputed at each use; passing it through a one-element ``transform``
    binds it to a lambda variable instead.
    """
    return F.get(F.transform(F.array(bound), body), 0)


def running_max(values: Column) -> Column:
    """Array of running maxima, in one pass over ``values``."""
    start = F.struct(F.array().cast("array<double>").alias("out"),
                     F.lit(float("-inf")).alias("m"))

    def step(acc: Column, v: Column) -> Column:
        m = F.greatest(acc["m"], v)
        return F.struct(F.concat(acc["out"], F.array(m)).alias("out"), m.alias("m"))

    return F.aggregate(values, start, step, lambda acc: acc["out"])
