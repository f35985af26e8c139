"""Classes of alike items among those that share a key, without comparing every two.

The items of each group are first compared with one of them, which settles pairs and
groups whose items are mostly alike. Where items of several classes are left, a few more
are drawn at random, and those outside the group's largest class are compared with them.
At last everything in the group that isn't of the same class is compared, so that no pair
with a shared key is left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.components import components
from clickwise.sources.tables import write_table

#: Items of a group with which those of other classes are compared before the rest are.
DRAWN = 16
#: Items of other classes that one task compares with their whole group.
PART = 512


def shared_keys(members: DataFrame, path: str) -> DataFrame:
    """The rows of ``members`` (key, id and more) whose key others have too, as a table.

    ``size`` is the number of rows with the key, ``rank`` their order by a hash
    of the id, and ``first`` the first of them with its other columns. The order
    is the same for all keys, so that groups of the same items have the same first.
    """
    group = Window.partitionBy("key")
    in_order = group.orderBy(F.xxhash64("id"))
    ranked = members.withColumns({"rank": F.row_number().over(in_order), "size": F.count("*").over(group),
                                  "first": F.first(F.struct(*[c for c in members.columns if c != "key"])).over(in_order)})
    return write_table(ranked.where("size > 1"), path)


def agreeing(one: str, other: str, longs: int) -> Column:
    """In how many bytes two prints, arrays of ``longs`` numbers, agree.

    A byte that differs sets its highest bit: by itself, or as the sum of its
    other bits and seven ones. The sum stays in range as the sign is left out of it.
    """
    differing = F.lit(0)
    for k in range(longs):
        bits = F.get(one, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k)))
        sums = (bits.bitwiseAND(F.lit(0x7F7F7F7F7F7F7F7F)) + F.lit(0x7F7F7F7F7F7F7F7F - 2**63)).bitwiseXOR(F.lit(-2**63))
        differing += F.bit_count(sums.bitwiseOR(bits).bitwiseAND(F.lit(0x8080808080808080 - 2**64)))
    return 8 * longs - differing


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the texts of both as ``left`` and ``right``; ``texts`` has an id and a text.

    Each side gets its texts on its own, so few pairs are sent to the texts and not the other way round.
    """
    return pairs.join(texts.toDF("a", "left"), "a").join(pairs.join(texts.toDF("b", "right"), "b"), ["a", "b"])


def ordered(pairs: DataFrame) -> DataFrame:
    """The ids of ``one`` and ``other`` as ``a`` and ``b``, each pair once and the lower id first."""
    return pairs.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).distinct()


def first_pairs(groups: DataFrame, close: Column) -> DataFrame:
    """Each item with the first of its group."""
    item = F.struct(*[c for c in groups.columns if c not in ("key", "rank", "size", "first")])
    return ordered(groups.where("rank > 1").select(F.col("first").alias("one"), item.alias("other")).where(close))


def several_classes(groups: DataFrame, classes: DataFrame, path: str) -> DataFrame:
    """The groups with items of several classes; ``apart`` marks those outside the largest, dealt to ``parts`` tasks."""
    group = Window.partitionBy("key")
    rooted = groups.join(classes.toDF("id", "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    apart = rooted.withColumn("apart", F.col("root") != F.mode("root").over(group))
    return write_table(apart.withColumn("parts", F.ceil(F.count_if("apart").over(group) / PART).cast("int")).where("parts > 0"), path)


def drawn_pairs(members: DataFrame, close: Column) -> DataFrame:
    """The items outside a group's largest class with those drawn from it, if of another class."""
    one, other = members.where(F.col("rank").between(2, DRAWN)).alias("one"), members.where("apart").alias("other")
    return ordered(one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.root") != F.col("other.root")) & close))


def remaining_pairs(members: DataFrame, close: Column) -> DataFrame:
    """All pairs of a group that aren't of one class; the items outside its largest class are dealt to several tasks."""
    one = members.where("apart").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).alias("one")
    other = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("other")
    same = (F.col("one.key") == F.col("other.key")) & (F.col("one.part") == F.col("other.part"))
    new = (F.col("one.root") != F.col("other.root")) & (~F.col("other.apart") | (F.col("one.id") < F.col("other.id")))
    return ordered(one.join(other, same & new & close))


def classes_of(groups: DataFrame, alike: Callable[[DataFrame], DataFrame], close: Column, folder: str,
               prints: DataFrame | None = None, closer: Column | None = None) -> DataFrame:
    """``node`` and ``root`` of the classes that alike items with a shared key form.

    ``groups`` comes from ``shared_keys``; ``alike`` returns those of the given
    pairs (a, b) that are alike. ``close`` tells from the columns of ``one`` and
    ``other`` whether two items can be alike, and ``closer`` does so from those of
    ``prints`` (id and more), which are fetched only where they are needed.
    """
    pairs = first_pairs(groups, close)
    if prints is not None:
        details = F.struct(*[c for c in prints.columns if c != "id"])
        pairs = (pairs.join(prints.select(F.col("id").alias("a"), details.alias("one")), "a")
                 .join(prints.select(F.col("id").alias("b"), details.alias("other")), "b").where(closer).select("a", "b"))
    classes = components(alike(write_table(pairs, f"{folder}/pairs-first")).select("a", "b"), f"{folder}/classes-first")
    for turn, least, compared in (("drawn", 3, drawn_pairs), ("rest", DRAWN + 1, remaining_pairs)):
        members = several_classes(groups.where(F.col("size") >= least).drop("first"), classes, f"{folder}/several-{turn}")
        if members.isEmpty():
            break
        if prints is not None:
            members = members.drop(*[c for c in prints.columns if c != "id"]).join(prints, "id")
        pairs = write_table(compared(members, close if prints is None else close & closer), f"{folder}/pairs-{turn}")
        found = write_table(alike(pairs).select("a", "b"), f"{folder}/found-{turn}")
        if not found.isEmpty():
            classes = components(classes.select(F.col("root").alias("a"), F.col("node").alias("b")).unionAll(found), f"{folder}/classes-{turn}")
    return classes
