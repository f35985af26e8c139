"""Spelling variants: frequent words and the rare ones that are one letter off.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. All such pairs are found with grams of variable length (VGRAM). A
dictionary of frequent grams is counted over all words; a word has a gram at
each place, which starts short and is extended while the dictionary has it, so
that each gram leads to a short list of words.

One edit affects only the grams that contain its place. A word is therefore
looked up by two of its grams that no single edit can both affect, those with
the shortest lists: every near word is in one of the two. A gram's place and
the word's length, which an edit moves by one at the most, divide the lists
further. What the lists have in common with the word is compared letter by
letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.tables import run_on_batches
from clickwise.session import run_folder
from clickwise.sources.tables import write_table

#: Shorter words have too many near ones that are other words.
LEAST_LETTERS = 7
#: Rarer words are left out.
LEAST_COUNT = 2
#: A word is a variant of a near one that is so many times as frequent.
TIMES = 10

SHORTEST, LONGEST = 3, 6
#: A gram is frequent if more words have it than this, and more than one in ``SHARE``:
#: so there are at most ``SHARE`` times a word's places of each length.
FREQUENT, SHARE = 64, 10_000
#: Places at each end of a word that have grams; those between add nothing.
REACH = 24
#: Marks of a word's start and end, which make grams there differ from others.
START, END = "\x02", "\x03"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame) -> DataFrame:
    """doc_id and ``word`` for each run of at least ``LEAST_LETTERS`` Latin letters in the texts, with A-Z as a-z."""
    words = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(words).alias("word"))


def places(length: int, more: int = 0) -> Iterator[int]:
    """Where a marked word of ``length`` has grams; ``more`` widens the reach."""
    last, reach = length - SHORTEST, REACH + more
    return range(last + 1) if last < 2 * reach else (*range(reach), *range(last + 1 - reach, last + 1))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that many ``words`` have, with the number of places where they do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for word in batch.column("word").to_pylist():
                marked = START + word + END
                found.update({marked[k:k + size] for k in places(len(marked)) for size in range(SHORTEST, LONGEST + 1)})
                if len(found) > 1_000_000:
                    yield pa.RecordBatch.from_pydict({"gram": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["gram", "n"])

    least = max(FREQUENT, words.count() // SHARE)
    grams = run_on_batches(words.select("word"), count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r.gram: r.n for r in grams.where(F.col("n") > least).collect()}


def gram_at(marked: str, place: int, frequent: dict[str, int]) -> str:
    """The shortest gram from ``place`` on that isn't frequent, or the longest there can be."""
    for size in range(SHORTEST, LONGEST):
        gram = marked[place:place + size]
        if gram not in frequent or place + size >= len(marked):
            return gram
    return marked[place:place + LONGEST]


def apart(grams: list[tuple[int, str]], frequent: dict[str, int]) -> tuple[tuple[int, str], tuple[int, str]]:
    """The two grams with the shortest lists that don't overlap, so that one edit affects one of them at the most."""
    best, choice, before = None, None, []
    ends = sorted((place + len(gram), frequent.get(gram, 0), place, gram) for place, gram in grams)
    k, least = 0, None
    for place, gram in grams:
        while k < len(ends) and ends[k][0] <= place:
            if least is None or ends[k][1] < least[0]:
                least = ends[k][1:]
            k += 1
        if least is not None and (best is None or least[0] + frequent.get(gram, 0) < best):
            best, choice = least[0] + frequent.get(gram, 0), (least[1:], (place, gram))
    return choice


def listed_and_sought(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """``word`` and ``n`` with their gram lists.

    ``listed`` are the keys (gram, place and length) under which others find
    the word, ``sought`` those under which words as long or one letter longer
    are found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed, sought = [], []
            for word in batch.column("word").to_pylist():
                marked = START + word + END
                length = len(marked)
                listed.append([f"{gram_at(marked, k, frequent)}{k}:{length}" for k in places(length, 1)])
                two = apart([(k, gram_at(marked, k, frequent)) for k in places(length)], frequent)
                sought.append([f"{gram}{k + move}:{length + longer}" for k, gram in two for longer, move in ((0, 0), (1, 0), (1, 1))])
            kind = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(listed, kind), pa.array(sought, kind)], names=["word", "n", "listed", "sought"])

    return run_on_batches(words.select("word", "n"), run, "word string, n long, listed array<string>, sought array<string>")


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """Every pair of near ``words`` (word, n), in both directions: word, n, other, other_n."""
    grams = write_table(listed_and_sought(words, frequent_grams(words)), f"{folder}/grams")
    keyed = lambda side, word, n: grams.select(F.explode(side).alias("key"), F.col("word").alias(word), F.col("n").alias(n)).withColumn("key", F.xxhash64("key"))
    one_edit = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
    pairs = (keyed("sought", "word", "n").join(keyed("listed", "other", "other_n"), "key")
             .where(one_edit & (F.levenshtein("word", "other", 1) == 1)).drop("key").distinct())
    pairs = write_table(pairs, f"{folder}/pairs")
    return pairs.unionAll(pairs.select("other", "other_n", "word", "n"))


def follow(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``, the last of the forms that lead on from it (``forms``: word, form).

    Each round doubles the steps taken. Forms get ``TIMES`` as frequent with
    each step, so there are few.
    """
    roots, turn = write_table(forms.select("word", F.col("form").alias("root")), f"{folder}/roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        turn += 1
        roots = write_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"{folder}/roots-{turn}")


def group_spellings(occurrences: DataFrame) -> DataFrame:
    """Group the spellings of words, given a row for each occurrence (``word``).

    Returns each distinct word of at least ``LEAST_LETTERS`` letters that
    occurs ``LEAST_COUNT`` times: word; n, its occurrences; n_near, its near
    words; ``form``, the most frequent of these (of equally frequent ones the
    first in code-point order) if it is ``TIMES`` as frequent as the word, with
    its ``form_n``; and ``root``, where the forms lead in the end, or the word
    itself. Null words don't count.
    """
    folder = run_folder(occurrences.sparkSession, "spelling")
    words = write_table(occurrences.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= LEAST_COUNT), f"{folder}/words")
    near = near_words(words, folder).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    near = near.select("word", "n_near", F.col("best.other").alias("form"), (-F.col("best.col1")).alias("form_n"), (-F.col("best.col1") >= TIMES * F.col("n")).alias("variant"))
    near = write_table(near.select("word", "n_near", *[F.when(F.col("variant"), F.col(c)).alias(c) for c in ("form", "form_n")]), f"{folder}/near")
    roots = follow(near.where("form is not null"), folder)
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
