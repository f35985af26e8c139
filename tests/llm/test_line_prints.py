import random

from pyspark.sql.functions import expr

from clickwise.llm.line_dedup import lengths_allow, line_prints, may_be_alike


def test_prints_allow_all_alike_lines(spark):
    rng = random.Random(14)
    rows = []
    for k in range(600):
        line = " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(5, 60)))
        other = list(line)
        for at in rng.sample(range(len(line)), int(len(line) * 0.09) if len(line) <= 90 else len(line) // 40):
            other[at] = rng.choice(["", "x", other[at] + "é"])
        rows += [(2 * k, line), (2 * k + 1, "".join(other))]
    prints = line_prints(spark.createDataFrame(rows, "line_key long, plain string")).drop("plain")
    one, other = prints.alias("one"), prints.alias("other")
    pairs = one.join(other, expr("one.line_key % 2 = 0 and other.line_key % 2 = 1"))
    allowed = {(r.a // 2, r.b // 2) for r in pairs.where(lengths_allow("one", "other") & may_be_alike("one", "other"))
               .selectExpr("one.line_key as a", "other.line_key as b").collect()}
    assert sum((k, k) in allowed for k in range(600)) >= 598
    assert len(allowed) < 2000
