"""Benchmark decontamination: find benchmark passages in documents, edited ones too.

A passage that was copied with few edits still shares many runs of q
characters with the original, at nearly the same distance from each other
(the q-gram lemma). So the shared runs are counted for each document, passage
and band of diagonals. Bands overlap, so that a copy always lies in one as a
whole. Where the count reaches what the edit budget leaves at least, a banded
alignment tells the number of edits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.quality import CONTINUES
from clickwise.llm.tables import filter_texts, map_texts
from clickwise.llm.textarrays import mix, utf8

Q = 12
#: Edits allowed for each character of a passage.
EDIT_SHARE = 0.05
#: Characters of passages that are searched for at once.
MOST_CHARACTERS = 4_000_000
#: Shared q-grams that are counted at once, and cells of an alignment.
MOST_AT_ONCE = 2_000_000
_FILTER_BITS = 22
_END = 0xFFFFFFFF


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points, with A-Z as a-z and any white space as a space, and where each text begins."""
    data, at = utf8(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).copy()
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes, np.concatenate([[0], np.cumsum(~CONTINUES[data])])[at]


def q_grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` characters from each place on."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    base = 0x9E3779B97F4A7C15
    runs = {1: codes.astype(np.uint64) + np.uint64(1)}
    for size in (2, 4, 8):
        half = runs[size // 2]
        runs[size] = half[:-(size // 2)] * np.uint64(pow(base, size // 2, 2**64)) + half[size // 2:]
    return mix(runs[8][:len(codes) - Q + 1] * np.uint64(pow(base, 4, 2**64)) + runs[4][8:])


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``keys`` in order, with the sums of their counts."""
    order = np.lexsort(keys[::-1])
    keys, counts = keys[:, order], counts[order]
    new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))) if keys.shape[1] else np.zeros(0, int)
    return keys[:, new], np.add.reduceat(counts, new) if len(new) else counts


@dataclass
class Passages:
    """An index of the q-grams of benchmark passages."""

    ids: pa.Array
    codes: np.ndarray
    at: np.ndarray
    budget: np.ndarray   # edits allowed for each passage
    least: np.ndarray    # q-grams that a copy within the budget shares at least
    hashes: np.ndarray   # sorted q-grams, with their passage and place
    passage: np.ndarray
    place: np.ndarray
    seen: np.ndarray     # a first, rough filter

    @classmethod
    def build(cls, ids: pa.Array, texts: pa.Array) -> Passages:
        codes, at = characters(texts)
        size = np.diff(at)
        budget = np.maximum(np.minimum((size * EDIT_SHARE).astype(int), size // Q - 1), 0)
        hashes = q_grams(codes)
        passage = np.searchsorted(at, np.arange(len(hashes)), "right") - 1
        inside = np.arange(len(hashes)) + Q <= at[passage + 1] if len(hashes) else np.zeros(0, bool)
        hashes, passage, place = hashes[inside], passage[inside], (np.arange(len(inside)) - at[passage])[inside]
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(ids, codes, at, budget, size + 1 - Q * (budget + 1), hashes[order], passage[order], place[order], seen)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which text has which passage, and with how many edits, in the order of the texts."""
        codes, at = characters(texts)
        grams = q_grams(codes)
        hits = np.flatnonzero(self.seen[grams >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.hashes, grams[hits], "left")
        many = np.searchsorted(self.hashes, grams[hits], "right") - first
        hits, first, many = hits[many > 0], first[many > 0], many[many > 0]
        rows = np.searchsorted(at, hits, "right") - 1
        inside = hits + Q <= at[rows + 1]
        hits, first, many, rows = hits[inside], first[inside], many[inside], rows[inside]
        rows, passage, band = self.count_bands(hits - at[rows], first, many, rows)
        edits = self.align(codes, at, rows, passage, band)
        good = edits <= self.budget[passage]
        rows, passage, edits = rows[good], passage[good], edits[good]
        order = np.lexsort((edits, passage, rows))  # the best of a passage's bands
        rows, passage, edits = rows[order], passage[order], edits[order]
        best = np.append(True, (rows[1:] != rows[:-1]) | (passage[1:] != passage[:-1])) if len(rows) else np.zeros(0, bool)
        return rows[best], passage[best], edits[best]

    def count_bands(self, places: np.ndarray, first: np.ndarray, many: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Row, passage and band where enough q-grams are shared.

        ``places`` are those of q-grams in their texts, which equal ``many``
        entries of the index from ``first`` on. Text that repeats itself shares
        each q-gram with many places of a passage, so they are counted by parts.
        """
        ends = np.cumsum(many)
        total = int(ends[-1]) if len(ends) else 0
        found, counts = np.zeros((3, 0), np.int64), np.zeros(0, np.int64)
        for begin in range(0, total, MOST_AT_ONCE):
            pair = np.arange(begin, min(begin + MOST_AT_ONCE, total))
            hit = np.searchsorted(ends, pair, "right")
            entry = first[hit] + pair - ends[hit] + many[hit]
            passage = self.passage[entry]
            band = np.floor_divide(places[hit] - self.place[entry], self.budget[passage] + 1)
            keys = np.stack([np.tile(rows[hit], 2), np.tile(passage, 2), np.concatenate([band, band - 1])])
            found, counts = _add_up(np.concatenate([found, keys], 1), np.append(counts, np.ones(keys.shape[1], np.int64)))
        return found[:, counts >= self.least[found[1]]]

    def align(self, codes: np.ndarray, at: np.ndarray, rows: np.ndarray, passage: np.ndarray, band: np.ndarray) -> np.ndarray:
        """The fewest edits between each passage and any stretch of text in its band."""
        if not len(rows):
            return np.zeros(0, int)
        step = max(1, MOST_AT_ONCE // int(4 * self.budget[passage].max() + 2))
        if len(rows) > step:
            return np.concatenate([self.align(codes, at, rows[k:k + step], passage[k:k + step], band[k:k + step]) for k in range(0, len(rows), step)])
        size, budget = np.diff(self.at)[passage], self.budget[passage]
        low = band * (budget + 1) - budget  # the lowest diagonal, and how many there are
        wide = int(2 * (budget.max() + 1) + 2 * budget.max())
        steps = np.arange(wide)
        best = np.full(len(rows), 1 << 30)
        cost = np.zeros((len(rows), wide), int)
        for k in range(int(size.max()) + 1):
            if (done := size == k).any():
                best[done] = cost[done].min(1)
            if k == size.max():
                return best
            own = self.codes[np.minimum(self.at[passage] + k, len(self.codes) - 1)]
            place = at[rows][:, None] + low[:, None] + k + steps
            inside = (place >= at[rows][:, None]) & (place < at[rows + 1][:, None])
            there = np.where(inside, codes[np.clip(place, 0, len(codes) - 1)], _END)
            left_out = np.append(cost[:, 1:], np.full((len(rows), 1), 1 << 29), 1) + 1
            cost = np.minimum(cost + (there != own[:, None]), left_out)
            cost = np.minimum.accumulate(cost - steps, 1) + steps


def load_passages(benchmark: DataFrame) -> list[Passages]:
    """The passages of ``benchmark`` (item_id, text), in groups of bounded size.

    Null texts, and those with fewer than ``Q`` characters, can't be found.
    """
    known = benchmark.where(F.length("text") >= Q)
    groups = max(1, -(-(known.agg(F.sum(F.length("text"))).first()[0] or 0) // MOST_CHARACTERS))
    found = []
    for group in range(groups):
        rows = known.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).select("item_id", "text").orderBy("item_id", "text").toArrow()
        rows = rows.combine_chunks()
        ids, texts = (rows.column(c).combine_chunks() if rows.num_rows else pa.array([], rows.schema.field(c).type) for c in ("item_id", "text"))
        found.append(Passages.build(*(x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (ids, texts))))
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and ``edits`` for each passage that a document has.

    A passage counts as found with up to one edit for 20 characters.
    Documents without one have no row; repeated documents have theirs each.
    """
    parts = []
    for passages in load_passages(benchmark):

        def search(texts: pa.Array, _: pa.RecordBatch, passages: Passages = passages) -> list:
            rows, passage, edits = passages.find(texts)
            at = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32))
            return [pa.ListArray.from_arrays(at, passages.ids.take(pa.array(passage))), pa.ListArray.from_arrays(at, pa.array(edits.astype(np.int32)))]

        parts.append(map_texts(docs, ["doc_id"], "item array<long>, edits array<int>", search)
                     .select("doc_id", F.explode(F.arrays_zip("item", "edits")).alias("x"))
                     .select("doc_id", F.col("x.item").alias("item_id"), "x.edits"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that have no benchmark passage, with all their columns."""
    for passages in load_passages(benchmark):

        def clean(texts: pa.Array, passages: Passages = passages) -> np.ndarray:
            keep = np.ones(len(texts), bool)
            keep[passages.find(texts)[0]] = False
            return keep

        docs = filter_texts(docs, clean)
    return docs
