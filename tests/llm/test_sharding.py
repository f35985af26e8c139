from clickwise.llm.sharding import assign_shards, write_shards


def test_equal_rows_are_parted(spark):
    docs = spark.createDataFrame([(None if k % 2 else k, None if k % 2 else f"text {k}") for k in range(4000)], "doc_id long, text string")
    sizes = assign_shards(docs, 8).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 8 and sizes.max() < 1.1 * sizes.mean()


def test_written_shards_hold_every_row(spark, scratch):
    rows = [(None, "no id", 1), (7, "a", 2), (7, "b", 3), (7, "b", 3), (8, None, 4)] + [(k, f"text {k}", k) for k in range(100, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    write_shards(docs, 4, f"{scratch}/shards")
    found = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(repr, found.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))
    assert found.select("_shard").distinct().count() == 4
