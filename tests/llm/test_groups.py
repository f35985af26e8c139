from pyspark.sql import functions as F

from clickwise.llm.groups import agreeing, classes_of, shared_keys
from clickwise.llm.line_dedup import fingerprints


def test_items_alike_are_found_wherever_they_are_in_a_large_group(spark, scratch):
    members = spark.range(2000).select(F.lit(7).cast("long").alias("key"), "id")
    alike = lambda pairs: pairs.where("b - a = 1000 or (a = 0 and b < 500)")
    found = {r.node: r.root for r in classes_of(shared_keys(members, f"{scratch}/shared"), alike, F.lit(True), scratch).collect()}
    first = {k: 0 for k in range(1, 500)} | {k + 1000: 0 for k in range(500)}
    assert found == first | {k + 1000: k for k in range(500, 1000)}


def test_lines_with_an_added_word_share_blocks_at_any_length(spark):
    rows = []
    for n in range(8, 45):
        words = [f"word{n}x{k}" for k in range(n)]
        rows += [(n, 0, 0, " ".join(words)), (n, 0, 1, " ".join(words[:n // 2] + ["added"] + words[n // 2:]))]
    lines = fingerprints(spark.createDataFrame(rows, "doc_id long, text_key long, place int, plain string"))
    blocks = {(r.doc_id, r.place): set(r.blocks) for r in lines.collect()}
    assert all(blocks[n, 0] & blocks[n, 1] for n in range(8, 45))


def test_few_pairs_are_compared_in_a_large_group_of_alike_items(spark, scratch):
    members = spark.range(2000).select(F.lit(7).cast("long").alias("key"), "id")
    compared = []

    def alike(pairs):
        compared.append(pairs.count())
        return pairs.where("pmod(xxhash64(a, b), 10) < 4")  # two in five, wherever they are

    found = classes_of(shared_keys(members, f"{scratch}/shared"), alike, F.lit(True), scratch).collect()
    assert {r.root for r in found} == {0} and len(found) == 1999
    assert sum(compared) < 20 * 2000


def test_alike_items_are_compared_once_each(spark, scratch):
    members = spark.range(1000).select(F.explode(F.expr("array(7L, 8L)")).alias("key"), "id")
    compared = []

    def alike(pairs):
        compared.append(pairs.count())
        return pairs

    found = classes_of(shared_keys(members, f"{scratch}/shared"), alike, F.lit(True), scratch).collect()
    assert {r.root for r in found} == {0} and compared == [999]


def test_agreeing_counts_equal_bytes(spark):
    one = [0, 1, 0x7F, 0x80, 0xFF, 0x81, 0, 0x80]
    rows = [(one, [b ^ c if k in at else b for k, b in enumerate(one)], 8 - len(at)) for c in (1, 0x7F, 0x80, 0xFF) for at in ([], [7], [0, 7], [1, 2, 3], range(8))]
    number = lambda row: [int.from_bytes(bytes(row), "little", signed=True)]
    prints = spark.createDataFrame([(number(a), number(b), n) for a, b, n in rows], "one array<long>, other array<long>, n int")
    assert prints.where(agreeing("one", "other", 1) != F.col("n")).count() == 0
