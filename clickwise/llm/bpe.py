"""Byte-level BPE: texts to token ids and back.

The merges of very many pieces of text run at once. All pieces lie in one
linked list of tokens, and a queue holds, for each merge rank, the places in
the list where that merge can be made. A bitmap in three levels says which
ranks have places, so the lowest is found by its first set bits. All places of
a rank are merged together; places that an earlier merge has changed are
skipped when their turn comes. A piece of a million bytes costs no more for
each byte than a short one.

Why merging all places of a rank together is right: in a trained vocabulary a
merge can only make pairs of higher rank, and places of one rank that overlap
are taken from left to right, as they would be one by one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.llm.tables import run_on_batches
from clickwise.llm.textarrays import pieces

#: How texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""

#: Pieces whose tokens are remembered in a task; the others are merged anew each time.
REMEMBERED = 200_000
#: Text encoded at once. Tasks need memory for several times as much.
PIECE_BYTES = 4_000_000
#: Tokens decoded at once, unless a single text has more.
PIECE_TOKENS = 500_000


class RankQueue:
    """Places by merge rank, with the lowest rank first.

    Each level of the bitmap has one bit for 64 bits of the level below.
    """

    def __init__(self, ranks: int):
        self.places: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * (-(-ranks // 64**k)) for k in (1, 2, 3)]

    def push(self, places: np.ndarray, ranks: np.ndarray) -> None:
        """Add places with their ranks."""
        if not len(places):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[starts[:-1]].tolist(), starts, starts[1:]):
            if rank in self.places:
                self.places[rank].append(places[a:b])
                continue
            self.places[rank] = [places[a:b]]
            for level in self.levels:
                rank, bit = divmod(rank, 64)
                level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank that has places, and those, in the order of the text."""
        rank = next((k for k, word in enumerate(self.levels[-1]) if word), None)
        if rank is None:
            return None
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank * 64 + (word & -word).bit_length() - 1
        found, at = self.places.pop(rank), rank
        for level in self.levels:
            at, bit = divmod(at, 64)
            level[at] &= ~(1 << bit)
            if level[at]:
                break
        return rank, np.sort(np.concatenate(found)) if len(found) > 1 else np.sort(found[0])


class ByteBpe:
    """Encodes and decodes with the merge ranks of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        """``tokens``: the bytes of each token, in the order of their ranks."""
        ids = {token: k for k, token in enumerate(tokens)}
        self.single = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        pairs = [(ids[t[:k]] << 32 | ids[t[k:]], rank) for rank, t in enumerate(tokens)
                 for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
        pairs.sort()
        self.pairs, self.ranks = (np.array(x, np.int64) for x in zip(*pairs)) if pairs else (np.zeros(1, np.int64) - 1, np.zeros(1, np.int64))
        self.none = len(tokens)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.begins = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.split = regex.compile(PATTERN)
        self.known: dict[str, int] = {}  # pieces by number; their ids lie in one array
        self.ids, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of joining two tokens, or ``none``."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], self.none)

    def merge(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces of bytes: all ids, and where each piece's begin; the last start is the end."""
        n = len(data)
        ids = np.append(self.single[data], -1)
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        last = np.zeros(n + 1, bool)  # the last token of its piece has no partner
        last[starts[1:] - 1] = last[n] = True
        queue = RankQueue(self.none)
        places = np.flatnonzero(~last)
        ranks = self.rank_of(ids[places], ids[after[places]])
        queue.push(places[ranks < self.none], ranks[ranks < self.none])
        while (found := queue.pop()) is not None:
            rank, places = found
            places = places[(ids[places] >= 0) & ~last[places]]
            places = places[self.rank_of(ids[places], ids[after[places]]) == rank]  # else an earlier merge was here
            if len(places) > 1:
                places = places[np.append(True, places[1:] != places[:-1])]
                joined = np.append(False, after[places[:-1]] == places[1:])
                if joined.any():  # of overlapping places, every second from the left
                    run = np.arange(len(places))
                    run -= np.maximum.accumulate(np.where(joined, 0, run))
                    places = places[run % 2 == 0]
            gone = after[places]
            ids[places], ids[gone] = rank, -1
            last[places] = last[gone]
            after[places] = after[gone]
            before[after[places]] = places
            left = before[places]
            left = left[left >= 0]
            near = np.concatenate([places, left[~last[left]]])
            near = near[~last[near]]
            ranks = self.rank_of(ids[near], ids[after[near]])
            queue.push(near[ranks < self.none], ranks[ranks < self.none])
        whole = ids[:n] >= 0
        count = np.concatenate([[0], np.cumsum(whole)])
        return ids[:n][whole].astype(np.int32), count[starts]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's begin (one more than texts)."""
        known, before = self.known, len(self.known)
        number = known.setdefault
        words, counts = [], []
        for text in texts:
            found = self.split.findall(text)
            counts.append(len(found))
            words += [number(part, len(known)) for part in found]
        raw = [part.encode() for part in islice(known, before, None)]
        if raw:
            starts = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
            ids, at = self.merge(np.frombuffer(b"".join(raw), np.uint8), starts)
            self.ids, self.at = np.concatenate([self.ids, ids]), np.concatenate([self.at, self.at[-1] + at[1:]])
        order = np.array(words, np.int64)
        begins, sizes = self.at[order], np.diff(self.at)[order]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        out = self.ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        while len(known) > REMEMBERED:
            known.popitem()  # the last one added
        self.at = self.at[:len(known) + 1]
        self.ids = self.ids[:self.at[-1]]
        return out, ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and where each text's begin."""
        begins, sizes = self.begins[ids], self.begins[ids + 1] - self.begins[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.bytes[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])], ends[at]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a file with a base64 token and its rank on each line."""
    rows = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    return [base64.b64decode(token) for token, _ in sorted(rows, key=lambda row: int(row[1]))]


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_texts(docs: DataFrame, ranks: str | None = None, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text; a null text has none.

    All columns stay; one that is already called ``to`` is replaced. Special
    tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks or default_ranks()))
    docs = docs.drop(to)
    schema = T.StructType([*docs.schema.fields, T.StructField(to, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(shared.value)
        for piece in pieces(batches, text, PIECE_BYTES):
            ids, at = coder.encode(piece.column(text).fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))],
                                             names=schema.names)

    return run_on_batches(docs, run, schema)


def decode_tokens(encoded: DataFrame, ranks: str | None = None, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for, as column ``to``."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks or default_ranks()))
    kept = [c for c in encoded.columns if c != to]
    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField(to, T.BinaryType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(shared.value)
        for batch in batches:
            tokens, at = batch.column(ids).values.to_numpy(), batch.column(ids).offsets.to_numpy()
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(at, at[first] + PIECE_TOKENS, "right")) - 1)
                data, ends = coder.decode(tokens[at[first]:at[last]], at[first:last + 1] - at[first])
                made = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(first, last - first) for c in kept), made], names=schema.names)
                first = last

    return run_on_batches(encoded.select(*[F.col(c) for c in kept]), run, schema)
