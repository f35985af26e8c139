"""Toxicity: boosted trees over dense features, with calibrated scores.

The lexicon is learned: words, and beginnings of words, that occur far more
often in texts marked as toxic. Beginnings also catch inflected and slightly
altered forms. A text is then described by how densely and how strongly it
uses the lexicon, how close that comes to second-person words, and by its
rates of capitals, punctuation and disguised spellings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.boosting import Steps, Trees, fit_isotonic, fit_trees
from clickwise.llm.quality import byte_set
from clickwise.llm.tables import filter_texts, labelled_sample, map_texts
from clickwise.llm.textarrays import FOLDED, Words, find_words, per_row, spans_hash, utf8

#: Labelled documents to learn from, at the most.
SAMPLE = 40_000
#: Toxic documents that must have a lexicon entry, and how many times more often than others (as a logarithm).
LEAST_SUPPORT = 4
LEAST_ODDS = 2.0
#: Bytes of a word's beginnings in the lexicon; the whole word is one more entry.
BEGINNINGS = (4, 6)
#: Words this close to a second-person word count as aimed at somebody.
NEAR = 5

SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre usted ustedes tú ti".split()

#: Features, and whether more of them may only raise (1) the score.
FEATURES = {"density": 1, "strength": 1, "strongest": 1, "hits": 1, "aimed": 0, "capitals": 0, "exclamations": 0,
            "punctuation": 0, "disguised": 0, "words": 0}


def hash_words(words: list[str]) -> np.ndarray:
    data, at = utf8(pa.array(words, pa.string()))
    return np.sort(spans_hash(data, at[:-1], at[1:], FOLDED))


def entries(data: np.ndarray, words: Words) -> np.ndarray:
    """The lexicon keys of each word: its beginnings and the word itself."""
    keys = [spans_hash(data, words.starts, np.minimum(words.starts + n, words.ends), FOLDED) + np.uint64(n)
            for n in BEGINNINGS]
    return np.stack([*keys, spans_hash(data, words.starts, words.ends, FOLDED)])


@dataclass
class Lexicon:
    keys: np.ndarray  # sorted
    odds: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(keys.shape)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.odds[at], 0.0)


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: Trees
    curve: Steps

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.curve(self.trees.margin(describe(texts, self.lexicon)))


LETTERS = byte_set(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
DISGUISES = byte_set(b"0123456789@$*#%!+")


def describe(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """The ``FEATURES`` of each text; an empty one has zeros."""
    data, at = utf8(texts)
    words = find_words(data, at)
    n, rows, n_words = len(texts), words.rows, np.maximum(words.counts, 1)
    odds = lexicon.look_up(entries(data, words)).max(0) if len(rows) else np.zeros(0)
    hit = odds > 0
    strongest = np.zeros(n)
    np.maximum.at(strongest, rows[hit], odds[hit])
    pronouns = hash_words(SECOND_PERSON)
    own = spans_hash(data, words.starts, words.ends, FOLDED)
    second = np.flatnonzero(pronouns[np.minimum(np.searchsorted(pronouns, own), len(pronouns) - 1)] == own)
    places = np.flatnonzero(hit)
    aimed = np.zeros(len(places), bool)
    if len(second):
        after = np.searchsorted(second, places)
        for side in (np.minimum(after, len(second) - 1), np.maximum(after - 1, 0)):
            aimed |= (np.abs(second[side] - places) <= NEAR) & (rows[second[side]] == rows[places])
    hits = np.bincount(rows[hit], minlength=n)
    inside = np.zeros(len(data), bool)  # a disguise: a letter, then a digit or sign, then a letter
    if len(data) > 2:
        letter = LETTERS[data]
        inside[1:-1] = DISGUISES[data[1:-1]] & letter[:-2] & letter[2:]
    size = np.maximum(np.diff(at), 1)
    rate = lambda of: per_row(byte_set(of)[data], at) / size
    return np.stack([hits / n_words, np.bincount(rows, odds, n) / n_words, strongest, np.log1p(hits),
                     np.bincount(rows[places[aimed]], minlength=n) / np.maximum(hits, 1), rate(bytes(range(65, 91))),
                     rate(b"!"), rate(b".,;:?-\"'"), per_row(inside, at) / n_words, np.log1p(words.counts)], 1)


def fit_lexicon(drawn: DataFrame) -> Lexicon:
    """Entries that mark toxic texts, counted by document over all of ``drawn`` (text, toxic)."""

    def count(texts: pa.Array, piece: pa.RecordBatch) -> list:
        data, at = utf8(texts)
        words = find_words(data, at)
        toxic = piece.column("toxic").to_numpy(zero_copy_only=False) > 0
        keys, rows = entries(data, words), words.rows
        order = np.lexsort((np.tile(rows, len(keys)), keys.ravel()))
        k, r = keys.ravel()[order], np.tile(rows, len(keys))[order]
        new = np.append(True, (k[1:] != k[:-1]) | (r[1:] != r[:-1])) if len(k) else np.zeros(0, bool)
        k, bad = k[new], toxic[r[new]]
        unique, inverse = np.unique(k, return_inverse=True)
        lists = [unique.view(np.int64), np.bincount(inverse, bad, len(unique)).astype(np.int64), np.bincount(inverse, minlength=len(unique))]
        first = np.zeros(len(texts) + 1, np.int32)
        first[1:] = len(unique)  # all counts go with the piece's first row
        return [pa.ListArray.from_arrays(pa.array(first), pa.array(x.astype(np.int64))) for x in lists]

    counts = map_texts(drawn, ["toxic"], "entry array<long>, bad array<long>, found array<long>", count)
    totals = drawn.agg(F.sum((F.col("toxic") > 0).cast("long")), F.count("*")).first()
    bad, other = (totals[0] or 0) + 1.0, totals[1] - (totals[0] or 0) + 1.0
    odds = F.log((F.col("bad") + 0.5) / bad) - F.log((F.col("found") - F.col("bad") + 0.5) / other)
    marks = (counts.select(F.explode(F.arrays_zip("entry", "bad", "found")).alias("x")).groupBy("x.entry")
             .agg(F.sum("x.bad").alias("bad"), F.sum("x.found").alias("found"))
             .where(F.col("bad") >= LEAST_SUPPORT).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
             .select("entry", "odds").toPandas())
    keys = marks.entry.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Lexicon(keys[order], marks.odds.to_numpy(float)[order])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from up to about ``sample`` labelled documents (``toxic`` 0 or 1).

    The lexicon comes from one half of them, the trees and the calibration
    from the other, so that chance finds in the lexicon get little weight.
    """
    drawn = labelled_sample(docs, labels, "toxic", sample)
    part = F.pmod(F.xxhash64("text"), F.lit(8))  # copies of a text fall into the same part
    lexicon = fit_lexicon(drawn.where(part < 4).select("text", "toxic"))
    rows = map_texts(drawn.where(part >= 4).withColumn("part", part), ["doc_id", "toxic", "part"], "features array<double>",
                     lambda texts, _: [pa.array(list(describe(texts, lexicon)), pa.list_(pa.float64()))]).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    x = np.stack(rows.features) if len(rows) else np.zeros((0, len(FEATURES)))
    y, last = (rows.toxic.to_numpy(float) > 0).astype(float), rows.part.to_numpy() == 7
    trees = fit_trees(x[~last], y[~last], list(FEATURES.values()))
    return ToxicityModel(lexicon, trees, fit_isotonic(trees.margin(x[last]), y[last]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, ``score`` (0 to 1) and ``predicted`` (1 from one half on) of every document.

    A null text is scored as an empty one; repeated rows are scored alike.
    """

    def score(texts: pa.Array, _: pa.RecordBatch) -> list:
        found = model.score(texts)
        return [found, (found >= 0.5).astype(np.int32)]

    return map_texts(docs, ["doc_id"], "score double, predicted int", score)


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below one half, with all their columns."""
    return filter_texts(docs, lambda texts: model.score(texts) < 0.5)
