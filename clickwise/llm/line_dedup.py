"""Line dedup: of lines that are alike, one stays in the whole corpus.

Lines are compared in lower case, and the first line of each form is kept.
Each form has a fingerprint of several blocks, and each block is the SimHash of
a few words in a row. Of all blocks in a line, those with the lowest values are
taken, so that forms that differ slightly have most of them in common. Lines that share a block are
compared by edit distance, and of each connected group the first line stays. Lines without
spaces, as in Chinese, are compared for equality alone.

Everything runs as DataFrame operations. Only numbers are shuffled for each
line; texts are fetched only for lines that share a block with others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.groups import agreeing, classes_of, shared_keys, with_texts
from clickwise.llm.tables import map_texts
from clickwise.llm.textarrays import find_words, mix, per_row, spans_hash, utf8, windows
from clickwise.session import run_folder
from clickwise.sources.tables import write_table

#: Lines with fewer words and characters, such as headings and list marks, may repeat.
LEAST_WORDS, LEAST_LENGTH = 5, 40
#: Blocks of each size in a fingerprint.
BLOCKS = 8
#: Edit similarity from which two lines are alike.
SIMILARITY = 0.9
#: Lines that may have more edits must share word pairs, too.
SHORT_BUDGET = 8
#: Edits that are looked for first.
FEW_EDITS = 32
#: Lines to be compared whose hashes are sent to all tasks; beyond, texts are shuffled to them.
MOST_BROADCAST = 2_000_000


#: Lines up to this length have no more edits than ``SHORT_BUDGET``.
SHORT_LENGTH = 90
#: For each byte, which of 32 counts it belongs to: a letter's own, or one shared by other characters.
LETTER_CELLS = np.where((np.arange(256) >= 97) & (np.arange(256) < 123), np.arange(256) - 97, 26 + np.arange(256) % 6)
#: For each count modulo 16, eight bits of which one changes from each to the next.
COUNT_BITS = np.array([(1 << n) - 1 if n <= 8 else 0xFF ^ ((1 << (n - 8)) - 1) for n in range(16)], np.uint8)


def edits(one: Column, other: Column, least: float = SIMILARITY) -> Column:
    """How many edits two lines of these lengths may differ by."""
    return F.floor(F.greatest(one, other) * (1 - least)).cast("int")


def corpus_lines(docs: DataFrame) -> DataFrame:
    """Every line that may not repeat: doc_id, text_key, place, plain.

    It has ``LEAST_WORDS`` words or more, or ``LEAST_LENGTH`` characters with a
    letter among them. A tab counts as a space. ``text_key`` tells apart texts
    that share an id.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.posexplode(F.split(F.replace(F.lower("text"), F.lit("\t"), F.lit(" ")), "\n")).alias("place", "plain"))
    spaces = F.length("plain") - F.length(F.replace("plain", F.lit(" ")))
    return lines.where((spaces >= LEAST_WORDS - 1) | ((F.length("plain") >= LEAST_LENGTH) & F.col("plain").rlike(r"\p{L}")))


def simhash(a: Column, b: Column, c: Column) -> Column:
    """The SimHash of three hashed words: each bit as most of them have it."""
    return a.bitwiseAND(b).bitwiseOR(a.bitwiseOR(b).bitwiseAND(c))


def fingerprints(lines: DataFrame) -> DataFrame:
    """Lines with their ``length`` and the ``blocks`` of their fingerprint in place of their plain form.

    A block is the SimHash of two words in a row in lines of a few words, of
    three in longer ones and of four in long ones, wherever in the line they
    are. Lines between two of these sizes have blocks of both, as alike ones
    may differ in their number of words. A changed or added word alters only the
    blocks around it. Words of one byte, such as the bars of table rows, don't
    count.
    """
    words = F.filter(F.split("plain", " "), lambda w: F.octet_length(w) > 1)
    hashed = lines.select("doc_id", "text_key", "place", F.xxhash64("plain").alias("line_key"), F.length("plain").alias("length"),
                          F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    n, pair = F.size("words"), F.xxhash64(F.lit("pair"))  # decides where two words differ
    following = lambda terms, k: F.slice(terms, k + 1, F.greatest(n - k, F.lit(0)))
    twos = F.zip_with("words", following("words", 1), lambda a, b: simhash(a, F.shiftleft(b, 1), pair))
    mixed = F.zip_with("words", following("words", 1), lambda a, b: a.bitwiseXOR(F.shiftleft(b, 1)))  # in long lines, every two words count as one
    longer = hashed.withColumn("mixed", F.when(n >= 28, mixed))
    threes = lambda terms: F.zip_with(F.arrays_zip(F.col(terms).alias("a"), following(terms, 1).alias("b")), following(terms, 2),
                                      lambda x, c: simhash(x.a, F.shiftleft(x.b, 1), F.shiftleft(c, 2)))
    lowest = lambda blocks: F.slice(F.sort_array(F.array_distinct(F.array_compact(blocks))), 1, BLOCKS)
    sizes = [((n > 2) & (n < 14), twos), ((n >= 10) & (n < 36), threes("words")), (n >= 28, threes("mixed"))]
    blocks = F.concat(*[F.when(fits, lowest(blocks)).otherwise(F.array().cast("array<long>")) for fits, blocks in sizes])
    return longer.select("doc_id", "text_key", "place", "line_key", "length", blocks.alias("blocks"))


def line_prints(lines: DataFrame) -> DataFrame:
    """``lines`` (line_key, plain) with their ``length`` and a ``print`` of four numbers.

    Up to ``SHORT_LENGTH`` characters, a print counts the line's letters: each of
    its bytes has so many bits that differ between two counts as these are
    apart, up to eight. In longer lines, a print is a sample of the word pairs.
    """
    turns = mix(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)

    def draw(column: pa.Array, _: pa.RecordBatch) -> list:
        data, at = utf8(column)
        letters = (data & 0xC0) != 0x80  # the first byte of each character
        length = per_row(letters, at)
        rows = np.repeat(np.arange(len(column)), np.diff(at))[letters]
        counts = np.bincount(rows * 32 + LETTER_CELLS[data[letters]], minlength=32 * len(column))
        prints = COUNT_BITS[counts % 16].reshape(-1, 32)
        words = find_words(data, at)
        pairs, first = windows(spans_hash(data, words.starts, words.ends), words, 2)
        of, starts = np.unique(words.rows[first], return_index=True)
        long = length[of] > SHORT_LENGTH
        if len(of):
            for k, turn in enumerate(turns):
                lowest = np.minimum.reduceat(pairs * turn, starts)
                prints[of[long], k] = (mix(lowest) >> np.uint64(56)).astype(np.uint8)[long]
        ends = pa.array(np.arange(len(column) + 1, dtype=np.int32) * 4)
        return [length.astype(np.int32), pa.ListArray.from_arrays(ends, pa.array(prints.view(np.int64).ravel()))]

    return map_texts(lines, ["line_key", "plain"], "length int, print array<long>", draw, "plain")


def lengths_allow(one: str, other: str) -> Column:
    """Whether two lines are of such lengths that they can be alike."""
    return F.abs(F.col(f"{one}.length") - F.col(f"{other}.length")) <= edits(F.col(f"{one}.length"), F.col(f"{other}.length"))


def may_be_alike(one: str, other: str) -> Column:
    """Whether the prints of two lines allow that they are alike.

    An edit changes two counts of letters by one at most. Alike lines that are
    longer share a quarter of all their word pairs or more, so that eight of the
    32 samples agree on average; two do in 998 of 1,000 such pairs.
    """
    lengths = F.col(f"{one}.length"), F.col(f"{other}.length")
    bits = sum((F.bit_count(F.get(f"{one}.print", F.lit(k)).bitwiseXOR(F.get(f"{other}.print", F.lit(k)))) for k in range(4)), F.lit(0))
    return (F.when(F.greatest(*lengths) <= SHORT_LENGTH, bits <= 2 * edits(*lengths))
            .when(F.least(*lengths) > SHORT_LENGTH, agreeing(f"{one}.print", f"{other}.print", 4) >= 2).otherwise(True))


def word_pairs(plain: Column) -> Column:
    """Hashes of every two words in a row, each once."""
    words = F.split(plain, " ")
    return F.array_distinct(F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), lambda a, b: F.xxhash64(a, b)))


def differing(both: DataFrame) -> DataFrame:
    """``left`` and ``right`` without the words with which both begin and end.

    Their edit distance stays the same, and takes far less time to find in long
    lines. One such word stays on each side, so that spaces are compared, too.
    """
    words = both.withColumns({"_left": F.split("left", " "), "_right": F.split("right", " ")})
    same = lambda a, b: F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False) - 1  # below 0: all are
    shorter = F.least(F.size("_left"), F.size("_right"))
    first = words.withColumn("_start", F.greatest(same(F.col("_left"), F.col("_right")) - 1, F.lit(0)).cast("int"))
    last = first.withColumn("_end", F.greatest(F.least(same(F.reverse("_left"), F.reverse("_right")) - 1, shorter - F.col("_start") - 1), F.lit(0)).cast("int"))
    middle = lambda side: F.array_join(F.slice(side, F.col("_start") + 1, F.size(side) - F.col("_start") - F.col("_end")), " ")
    return last.withColumns({"left": middle("_left"), "right": middle("_right")}).drop("_left", "_right", "_start", "_end")


def alike(pairs: DataFrame, lines: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The pairs whose plain forms (``lines``: line_key, plain) are alike by edit distance.

    Longer lines must also share two fifths of their word pairs, which is much
    quicker to see: those with a changed letter in nearly every other word
    don't count as alike. Few edits show in a narrow band of the alignment,
    so all that a line may have are looked for last.
    """
    both = with_texts(pairs, lines)
    close = both.withColumn("budget", edits(F.length("left"), F.length("right"), least)).where(F.abs(F.length("left") - F.length("right")) <= F.col("budget"))
    sides = F.array(F.struct(word_pairs(F.col("left")).alias("left"), word_pairs(F.col("right")).alias("right")))  # made once for all uses
    akin = F.exists(sides, lambda x: F.size(F.array_intersect(x.left, x.right)) >= 0.4 * F.greatest(F.size(x.left), F.size(x.right)))
    few = F.expr(f"levenshtein(left, right, least(budget, {FEW_EDITS})) >= 0")
    all_edits = F.expr(f"budget > {FEW_EDITS} and levenshtein(left, right, budget) >= 0")
    return differing(close.where((F.col("budget") <= SHORT_BUDGET) | akin)).where(few | all_edits).select("a", "b")


def repeated_lines(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The lines that go: doc_id, text_key and ``places``, their numbers in the document from 0.

    The first line of a group is the one with the lowest doc_id, then the
    lowest place. Rows that repeat both id and text count as one document.
    """
    folder = folder or run_folder(docs.sparkSession, "line_dedup")
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    lines = write_table(fingerprints(corpus_lines(docs)), f"{folder}/lines")
    first = F.min(F.struct("doc_id", "text_key", "place")).alias("first")
    forms = write_table(lines.groupBy("line_key").agg(first, F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("length", "blocks")]), f"{folder}/forms")
    shared = shared_keys(forms.select(F.explode("blocks").alias("key"), F.col("line_key").alias("id"), "length"), f"{folder}/shared")
    needed = write_table(shared.select(F.col("id").alias("line_key")).distinct(), f"{folder}/needed")
    wanted = F.broadcast(needed) if needed.count() <= MOST_BROADCAST else needed
    plain = (corpus_lines(docs).select(F.xxhash64("plain").alias("line_key"), "plain").join(wanted, "line_key", "left_semi")
             .dropDuplicates(["line_key"]))
    texts = write_table(line_prints(plain), f"{folder}/texts")
    groups = classes_of(shared, lambda pairs: alike(pairs, texts.select("line_key", "plain")), lengths_allow("one", "other"), folder,
                        texts.select(F.col("line_key").alias("id"), "length", "print"), may_be_alike("one", "other"))
    rooted = forms.join(groups, forms.line_key == groups.node, "left").select("line_key", "first", "n", F.coalesce("root", "line_key").alias("root"))
    stays = rooted.groupBy("root").agg(F.min("first").alias("stays"), F.sum("n").alias("n")).where("n > 1").drop("n")
    removed = rooted.join(stays, "root").select("line_key", "stays")
    return (lines.join(removed, "line_key").where(F.struct("doc_id", "text_key", "place") != F.col("stays"))
            .groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places")))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, and two more columns.

    ``n_lines``: lines before; ``n_removed``: lines that went. A document may
    lose all its lines; its text is then empty. Null and empty texts, and
    documents without an id, stay as they are.
    """
    gone = repeated_lines(docs).toDF("_id", "_key", "_places")  # names of their own, as documents may have such columns
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, k: ~F.array_contains("_places", k))
    joined = docs.drop("n_lines", "n_removed").join(gone, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    removed = F.coalesce(F.size("_places"), F.lit(0))
    columns = [F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text" else F.col(c)
               for c in docs.columns if c not in ("n_lines", "n_removed")]
    return joined.select(*columns, F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), removed.alias("n_removed"))
