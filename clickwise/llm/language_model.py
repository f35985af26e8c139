"""A language model over subwords: the probability of a text over all its segmentations.

The pieces of an existing vocabulary can make up a word in many ways. A forward
recursion in log space adds up the probabilities of all of them. The
vocabulary's own scores are the first weights; how often the training words
use each piece, over all segmentations, refines them. Words seen in training
are one more way to make a word: an arc over all of it, weighted by its count.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.tables import map_texts
from clickwise.llm.textarrays import FOLDED, find_words, spans_hash, utf8
from clickwise.session import run_folder
from clickwise.sources.tables import write_table

#: Times that the weights are refined.
ROUNDS = 2
#: The most frequent words, whose counts all tasks have; counts of others are joined.
FREQUENT = 300_000
#: Bytes from which words go through the lattice one by one, as few are as long.
LONG_WORD = 200
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Lattice:
    """Pieces by hash, with the logarithms of their probabilities. A space begins a word."""

    hashes: np.ndarray  # sorted
    logs: np.ndarray
    longest: int

    @classmethod
    def from_vocabulary(cls, path: str) -> Lattice:
        """The pieces of a SentencePiece file, weighted by their place in the order of its scores."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        known: dict[bytes, float] = {bytes([b]): 1e-6 for b in range(256)}
        for k in range(model.vocab_size()):
            piece = model.id_to_piece(k).replace("▁", " ").encode()
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)):
                known[piece] = known.get(piece, 0) + 1 / (10 - min(model.get_score(k), 0))
        hashes = []
        for piece in known:
            value = 0
            for b in piece:
                value = (value * int(_BASE) + b + 1) % 2**64
            hashes.append(value)
        order = np.argsort(np.array(hashes, np.uint64))
        weights = np.array(list(known.values()))[order]
        return cls(np.array(hashes, np.uint64)[order], np.log(weights / weights.sum()), max(map(len, known)))

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
        """The log probability of each word; with ``counts``, the expected uses of each piece."""
        out, uses = np.zeros(len(starts)), np.zeros(len(self.hashes))
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        size = ends - starts
        for k in np.flatnonzero(size >= LONG_WORD):
            out[k] = self._long_word(data[starts[k]:ends[k]], seen, None if counts is None else counts[k], uses)
        for length in np.unique(size[size < LONG_WORD]):
            rows = np.flatnonzero(size == length)
            step = max(1, 2_000_000 // int(length + 1))
            for part in np.split(rows, np.arange(step, len(rows), step)):
                out[part] = self._same_length(data, starts[part], int(length), seen, None if counts is None else counts[part], uses)
        return out if counts is None else uses

    def _long_word(self, spelled: np.ndarray, seen: np.ndarray, count: float | None, uses: np.ndarray) -> float:
        """Finds each length of piece at all places at once; only the recursion goes byte by byte."""
        codes = np.append(np.uint8(32), _LOWER[spelled]).astype(np.uint64) + np.uint64(1)
        hashes, found = np.zeros(len(codes), np.uint64), []
        for size in range(1, min(self.longest, len(codes)) + 1):
            hashes = hashes[:len(codes) - size + 1] * _BASE + codes[size - 1:]
            begin = np.flatnonzero(seen[hashes >> np.uint64(64 - _FILTER_BITS)])
            piece = np.minimum(np.searchsorted(self.hashes, hashes[begin]), len(self.hashes) - 1)
            known = self.hashes[piece] == hashes[begin]
            found.append(np.stack([begin[known], begin[known] + size, piece[known]]))
        begin, end, piece = np.concatenate(found, 1)
        forward = _add_paths(begin, end, self.logs[piece], len(codes))
        if count is not None:
            backward = _add_paths(len(codes) - end, len(codes) - begin, self.logs[piece], len(codes))[::-1]
            uses += np.bincount(piece, np.exp(forward[begin] + self.logs[piece] + backward[end] - forward[-1]) * count, len(uses))
        return forward[-1]

    def _same_length(self, data: np.ndarray, starts: np.ndarray, length: int, seen: np.ndarray,
                     counts: np.ndarray | None, uses: np.ndarray) -> np.ndarray:
        n, size = len(starts), length + 1
        prefix = np.zeros((size + 1, n), np.uint64)
        for k in range(size):
            byte = np.full(n, 32, np.uint64) if k == 0 else _LOWER[data[starts + k - 1]].astype(np.uint64)
            prefix[k + 1] = prefix[k] * _BASE + byte + np.uint64(1)
        forward = np.full((size + 1, n), -np.inf)
        forward[0] = 0
        arcs = []
        for end in range(1, size + 1):
            for begin in range(max(0, end - self.longest), end):
                hashes = prefix[end] - prefix[begin] * np.uint64(pow(int(_BASE), end - begin, 2**64))
                rows = np.flatnonzero(seen[hashes >> np.uint64(64 - _FILTER_BITS)])
                piece = np.minimum(np.searchsorted(self.hashes, hashes[rows]), len(self.hashes) - 1)
                found = self.hashes[piece] == hashes[rows]
                rows, piece = rows[found], piece[found]
                if len(rows):
                    forward[end, rows] = np.logaddexp(forward[end, rows], forward[begin, rows] + self.logs[piece])
                    if counts is not None:
                        arcs.append((begin, end, rows, piece))
        if counts is not None:
            backward = np.full((size + 1, n), -np.inf)
            backward[size] = 0
            for begin, end, rows, piece in reversed(arcs):
                after = backward[end, rows] + self.logs[piece]
                backward[begin, rows] = np.logaddexp(backward[begin, rows], after)
                share = np.exp(forward[begin, rows] + after - forward[size, rows]) * counts[rows]
                uses += np.bincount(piece, share, len(uses))
        return forward[size]


def _add_paths(begin: np.ndarray, end: np.ndarray, logs: np.ndarray, size: int) -> np.ndarray:
    """The log of the summed weights of all paths from 0 to each place up to ``size``."""
    order = np.argsort(end, kind="stable")
    total = [0.0] + [-math.inf] * size
    for a, b, weight in zip(begin[order].tolist(), end[order].tolist(), logs[order].tolist()):
        high, low = total[b], total[a] + weight
        if high < low:
            high, low = low, high
        if high > -math.inf:
            total[b] = high + math.log1p(math.exp(low - high))
    return np.array(total)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (A-Z as a-z) occurs: key, word, n."""

    def count(texts: pa.Array, _: pa.RecordBatch) -> list:
        data, at = utf8(texts)
        words = find_words(data, at)
        keys, first, n = np.unique(spans_hash(data, words.starts, words.ends, FOLDED), return_index=True, return_counts=True)
        ends = np.zeros(len(texts) + 1, np.int32)
        ends[1:] = len(keys)  # all counts go with the piece's first row
        low = _LOWER[data].tobytes()
        spelled = [low[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        return [pa.ListArray.from_arrays(pa.array(ends), x) for x in (pa.array(keys.view(np.int64)), pa.array(spelled, pa.binary()), pa.array(n))]

    return (map_texts(docs, [], "key array<long>, word array<binary>, n array<long>", count)
            .select(F.explode(F.arrays_zip("key", "word", "n")).alias("x")).groupBy("x.key", "x.word").agg(F.sum("x.n").alias("n")))


def refine(lattice: Lattice, words: DataFrame) -> Lattice:
    """Weigh the pieces by their expected uses in all training words."""

    def use(spelled: pa.Array, piece: pa.RecordBatch) -> list:
        data, at = utf8(spelled)
        uses = lattice.words(data, at[:-1], at[1:], piece.column("n").to_numpy().astype(float))
        ends = np.zeros(len(spelled) + 1, np.int32)
        ends[1:] = len(uses)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(uses))]

    uses = (map_texts(words, ["n"], "uses array<double>", use, text="word").select(F.posexplode("uses").alias("piece", "uses"))
            .groupBy("piece").agg(F.sum("uses").alias("uses")).orderBy("piece").toPandas())
    weights = np.full(len(lattice.hashes), 0.01)
    weights[uses.piece.to_numpy(int)] += uses.uses.to_numpy(float)
    return Lattice(lattice.hashes, np.log(weights / weights.sum()), lattice.longest)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def score_texts(docs: DataFrame, training: Column, vocabulary: str | None = None, folder: str | None = None) -> DataFrame:
    """The log10 probability of every text, learned from those for which ``training`` holds.

    Returns doc_id, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (of them, seen in training), ``train_tokens``, ``base_score`` (single words
    with add-one smoothing) and ``score``. A null text is an empty one, with
    the end alone. Repeated rows are scored each, and count each in training.
    """
    folder = folder or run_folder(docs.sparkSession, "language_model")
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    learned = docs.where("training")
    words = write_table(count_words(learned), f"{folder}/words")
    ends = learned.count()
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + ends, kinds + (ends > 0)
    lattice = Lattice.from_vocabulary(vocabulary or default_vocabulary())
    for _ in range(ROUNDS if total > ends else 0):
        lattice = refine(lattice, words)
    by_count = words.groupBy("n").count().orderBy(F.desc("n")).limit(FREQUENT).toPandas()
    within = by_count[by_count["count"].cumsum() <= FREQUENT]
    lowest = int(within.n.min()) if len(within) else 1 << 62
    top = words.where(F.col("n") >= lowest).select("key", "n").toPandas()
    order = np.argsort(top.key.to_numpy(np.int64).view(np.uint64))
    top_keys, top_counts = top.key.to_numpy(np.int64).view(np.uint64)[order], top.n.to_numpy(float)[order]
    unseen, scale = kinds + 1.0, np.log10(total + kinds + 1.0)

    def score(texts: pa.Array, _: pa.RecordBatch) -> list:
        data, at = utf8(texts)
        found, n = find_words(data, at), len(texts)
        keys, first, each = np.unique(spans_hash(data, found.starts, found.ends, FOLDED), return_index=True, return_inverse=True)
        made = lattice.words(data, found.starts[first], found.ends[first]) + np.log(unseen)  # a logarithm: long words have tiny shares
        count = np.zeros(len(keys))
        if len(top_keys):
            place = np.minimum(np.searchsorted(top_keys, keys), len(top_keys) - 1)
            count = np.where(top_keys[place] == keys, top_counts[place], 0)
        rows, frequent = found.rows, (count > 0)[each]
        add = lambda values: np.bincount(rows[frequent], values[each][frequent], n).astype(float)
        rest = np.flatnonzero(~frequent)
        cuts = pa.array(np.searchsorted(rest, found.at).astype(np.int32))
        return [found.counts + 1, add(np.ones(len(keys))).astype(np.int64), add(np.log10(count + 1)),
                add(np.log10(np.maximum(count, 1) + np.exp(made))), pa.ListArray.from_arrays(cuts, pa.array(keys[each][rest].view(np.int64))),
                pa.ListArray.from_arrays(cuts, pa.array(made[each][rest]))]

    scored = write_table(map_texts(docs, ["doc_id", "training"], "n_tokens long, known long, base double, own double, rest array<long>, made array<double>", score)
                         .withColumn("row", F.monotonically_increasing_id()), f"{folder}/scored")
    rare = scored.select("row", F.explode(F.arrays_zip("rest", "made")).alias("x")).select("row", F.col("x.rest").alias("key"), "x.made")
    counted = rare.join(words.where(F.col("n") < lowest).select("key", "n"), "key", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    sums = counted.groupBy("row").agg(F.sum((F.col("n") > 0).cast("long")).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"),
                                      F.sum(F.when(F.col("n") > 0, F.log10(F.col("n") + F.exp("made"))).otherwise(F.col("made") / float(np.log(10)))).alias("more_own"))
    end = float(np.log10(ends + 1.0))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.join(sums, "row", "left").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", (plus("known", "more_known") + int(ends > 0)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), (plus("base", "more_base") + end - F.col("n_tokens") * float(scale)).alias("base_score"),
        (plus("own", "more_own") + float(np.log10(max(ends, 1))) - F.col("n_tokens") * float(scale)).alias("score"))
