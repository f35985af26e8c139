"""Sharding by sampled splitters: shards of nearly equal size from ranges of a key.

Documents are ordered by a key that scatters them and keeps equal texts
together. A sample of keys, drawn in proportion to size, gives the quantiles
at which the key is cut into many fine ranges. Their exact sizes are then
counted, ranges that turn out too full are cut again, and neighbouring ranges
are joined to shards. A shard is thus a range of the key, so any task can tell
where a document belongs by a few comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import run_folder
from clickwise.sources.tables import write_table

#: Fine ranges in each shard, and keys sampled for each range.
RANGES_PER_SHARD = 64
SAMPLED_PER_RANGE = 40
#: What a document takes besides its text.
OVERHEAD = 16

_TEXT_BITS = 40


def document_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 and a fixed overhead; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def document_key(text: Column) -> Column:
    """A key under which equal texts are neighbours, each row with a place of its own.

    The place comes from the row's number, so that even rows that are equal in
    all columns can be parted.
    """
    low = (1 << (64 - _TEXT_BITS)) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(low)))


def range_of(keys: DataFrame, splitters: list[int], to: str) -> DataFrame:
    """Add the number of splitters that are not above ``key``, by binary search."""
    size = 1 << len(splitters).bit_length()
    bounds = F.array(*[F.lit(x).cast("long") for x in splitters]) if len(splitters) < 2 else F.from_json(F.lit(str(splitters)), "array<long>")
    keys, step = keys.withColumn(to, F.lit(0)), size // 2
    while step and splitters:
        above = F.get(bounds, F.col(to) + (step - 1)) <= F.col("key")  # null beyond the last splitter
        keys = keys.withColumn(to, F.col(to) + F.when(above, step).otherwise(0))
        step //= 2
    return keys


def sample_splitters(keys: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut ``keys`` (key, size) into ``ranges`` parts of about equal size.

    A document is drawn with a chance in proportion to its size, by a hash of
    its key, so that every run draws the same.
    """
    chance = F.col("size") * (ranges * SAMPLED_PER_RANGE / max(total, 1))
    drawn = keys.where(F.pmod(F.xxhash64("key", F.lit(3)), F.lit(1 << 30)) < chance * (1 << 30))
    cuts = [k / ranges for k in range(1, ranges)]
    found = drawn.agg(F.percentile_approx("key", cuts, 20 * ranges).alias("cuts")).first().cuts
    return sorted(set(found or []))


def count_ranges(keys: DataFrame, splitters: list[int]) -> list:
    """Size, rows, and lowest and highest key of each range that has documents, in order."""
    return (range_of(keys, splitters, "range").groupBy("range")
            .agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
            .orderBy("range").collect())


def assign_shards(docs: DataFrame, shards: int, folder: str | None = None, whole: bool = False) -> DataFrame:
    """Put every document into a shard: doc_id, size, text_crc32, shard and slot.

    With ``whole``, a column ``row`` holds all columns of the document as well.

    Shards are numbered from 0, and so are the ``slot`` numbers of the
    documents within each. No shard is larger than its share by more than
    about a fine range or a single document. Copies of a text are in one
    shard unless a border of a shard runs through their group. Null ids and
    texts are placed like any value; repeated rows each get a slot.
    """
    folder = folder or run_folder(docs.sparkSession, "sharding")
    row = [F.struct(*docs.columns).alias("row")] if whole else []
    keys = write_table(docs.select(*row, "doc_id", document_size(F.col("text")).alias("size"),
                                   F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
                                   document_key(F.col("text")).alias("key")), f"{folder}/keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    splitters = sample_splitters(keys, total, shards * RANGES_PER_SHARD)
    most = 2 * total / (shards * RANGES_PER_SHARD)
    counts = count_ranges(keys, splitters)
    while True:  # cut overfull ranges evenly, as long as they have several keys
        more = {r.low + (r.high - r.low + 1) * k // parts for r in counts if r.size > most and r.high > r.low and r.n > 1
                for parts in (min(r.n, int(r.size / most) + 1),) for k in range(1, parts)}
        more = more - set(splitters)
        if not more:
            break
        splitters = sorted({*splitters, *more})
        counts = count_ranges(keys, splitters)
    spark, before, rows, placed = docs.sparkSession, 0, {}, []
    for r in counts:
        shard = min(shards - 1, int((before + r.size / 2) * shards / max(total, 1)))
        placed.append((r.range, shard, rows.get(shard, 0)))
        before, rows[shard] = before + r.size, rows.get(shard, 0) + r.n
    ranges = spark.createDataFrame(placed, "range int, shard int, first long")
    order = Window.partitionBy("range").orderBy("key", "doc_id")
    return (range_of(keys, splitters, "range").withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(ranges), "range")
            .select(*(["row"] if whole else []), "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write all documents to a folder ``_shard=N`` for each shard, each file in the order of the slots."""
    placed = assign_shards(docs, shards, whole=True).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.select("row.*", F.col("shard").alias("_shard")).write.partitionBy("_shard").parquet(path)
