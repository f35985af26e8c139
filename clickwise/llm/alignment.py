"""Aligning two tokenizers: which tokens of one stand where the other has which.

Both encode the same bytes. Where tokens of both end at the same byte, the
text is cut, and so falls into groups of tokens that cover the same bytes. The
last tokens of a group, which end together, are linked; how often two ids are
linked in the whole corpus tells how well they correspond.

Most groups are one token on each side with the same bytes. For these, an
array gives the only id that it can be on the other side, so they are counted
in a vector as long as the vocabulary. Only the links of other groups are
counted as pairs in a shuffle.

The table of counts can be sent to all tasks: tokens that end together end in
the same bytes, so one is an ending of the other. There are no more such pairs
than the vocabularies' tokens have endings, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.tables import map_texts, run_on_batches
from clickwise.session import run_folder
from clickwise.sources.tables import write_table

#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 200_000

_ENCODED = "n_a long, n_b long, n_groups long, groups_sha256 string, same array<int>, pairs array<long>"


def byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for themselves; the other bytes have
    the characters from 256 on, in their order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def parts_of(text: str, size: int = PART_CHARS) -> list[str]:
    """Cut a long text at spaces between letters, which both tokenizers put at the start of a token.

    The space itself goes, as each part is encoded with one before it.
    """
    parts, start = [], 0
    between = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
    while len(text) - start > size and (cut := between.search(text, start + size)):
        parts.append(text[start:cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


class TokenPair:
    """Two tokenizers, kept as the contents of their files so that tasks need no file."""

    def __init__(self, byte_level: str, pieces: str):
        """Paths of a byte-level vocabulary (JSON) and a sentence-piece model."""
        with open(byte_level, encoding="utf-8") as file:
            self.byte_level = file.read()
        with open(pieces, "rb") as file:
            self.pieces = file.read()
        first, second = self.load()
        bytes_of = byte_of()
        self.a = [bytes(bytes_of[c] for c in token) if all(c in bytes_of for c in token) else token.encode()
                  for token in (first.id_to_token(k) for k in range(first.get_vocab_size()))]
        self.b = [bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()
                  for piece in (second.id_to_piece(k) for k in range(second.get_piece_size()))]
        # Of several ids with the same bytes (a letter and its byte), the piece is the usual one and comes last.
        ids = {token: k for k, token in enumerate(self.b)}
        self.same = np.array([ids.get(token, -1) for token in self.a])

    def load(self) -> tuple:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        first = Tokenizer.from_str(self.byte_level)
        first.encode_special_tokens = True  # their strings in a text are text
        return first, SentencePieceProcessor(model_proto=self.pieces)


def shared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the byte places ``a`` are also in ``b``, and the other way round."""
    size = max(a[-1] if len(a) else 0, b[-1] if len(b) else 0) + 1
    marks = np.zeros((2, size), bool)
    marks[0, a] = marks[1, b] = True
    return marks[1][a], marks[0][b]


class Aligner:
    """Encodes and aligns many texts at once."""

    def __init__(self, pair: TokenPair):
        self.pair = pair
        self.first, self.second = pair.load()
        self.lengths = [np.array([len(t) for t in side]) for side in (pair.a, pair.b)]
        self.begins = [np.cumsum(n) - n for n in self.lengths]
        self.bytes = [np.frombuffer(b"".join(side), np.uint8) for side in (pair.a, pair.b)]
        #: Each id as text with what follows it: first ids within a group and at its end, then the same for second ids.
        self.words = np.array([f"{k}{end}" for n, ends in ((len(pair.a), ",|"), (len(pair.b), ",;")) for k in range(n) for end in ends], object)

    def spelled(self, side: int, ids: np.ndarray) -> bytes:
        """The bytes of a text's tokens."""
        sizes = self.lengths[side][ids]
        ends = np.cumsum(sizes)
        return self.bytes[side][np.arange(sizes.sum()) + np.repeat(self.begins[side][ids] - ends + sizes, sizes)].tobytes()

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both sides' tokens of each text; none where the tokens' bytes are not the text's."""
        parts = [parts_of(t) if t else [] for t in texts]
        flat = list(chain.from_iterable(parts))
        first = iter(e.ids for e in self.first.encode_batch_fast([" " + p for p in flat], add_special_tokens=False))
        second = iter(self.second.encode(flat, num_threads=1))
        none, found = np.zeros(0, np.int64), []
        for text, own in zip(texts, parts):
            pair = tuple(np.concatenate([none, *(np.array(next(side), np.int64) for _ in own)]) for side in (first, second))
            right = text and all(self.spelled(k, ids) == b" " + text.encode() for k, ids in enumerate(pair))
            found.append(pair if right else (none, none))
        return found

    def __call__(self, texts: pa.Array, _: pa.RecordBatch) -> list:
        """The columns of ``_ENCODED``."""
        encoded = self.encode(texts.fill_null("").to_pylist())
        a, b = (np.concatenate([np.zeros(0, np.int64), *(pair[k] for pair in encoded)]) for k in (0, 1))
        a_at, b_at = (np.concatenate([[0], np.cumsum([len(pair[k]) for pair in encoded])]) for k in (0, 1))
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        last_a, last_b = (np.flatnonzero(x) for x in shared(ends_a, ends_b))  # of each group
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        left, right = a[last_a], b[last_b]
        plain = (size_a == 1) & (size_b == 1) & (self.pair.same[left] == right)
        group_at = np.searchsorted(last_a, a_at)

        order = np.empty(len(a) + len(b), np.int64)  # the tokens of each group, first a then b
        for ids, last, sizes, shift, base in ((a, last_a, size_a, last_b - size_b + 1, 0), (b, last_b, size_b, last_a + 1, 2 * len(self.pair.a))):
            at_end = np.zeros(len(ids), np.int64)
            at_end[last] = 1
            order[np.arange(len(ids)) + np.repeat(shift, sizes)] = base + 2 * ids + at_end
        cuts = a_at + b_at
        digests = [hashlib.sha256("".join(self.words[order[i:j]])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(cuts[:-1], cuts[1:])]

        def lists(values: np.ndarray, flags: np.ndarray, kind: type) -> pa.Array:
            at = np.concatenate([[0], np.cumsum(flags)])[group_at]
            return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values[flags].astype(kind)))

        return [np.diff(a_at), np.diff(b_at), np.diff(group_at), digests, lists(left, plain, np.int32),
                lists(left * len(self.pair.b) + right, ~plain, np.int64)]


def link_counts(encoded: DataFrame, pair: TokenPair) -> DataFrame:
    """``link`` (first id times the number of second ids, plus the second id) and ``n``, how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pair.a), np.int64)
        for batch in batches:
            total += np.bincount(batch.column("same").flatten().to_numpy(), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found * len(pair.b) + pair.same[found]), pa.array(total[found])], names=["link", "n"])

    plain = run_on_batches(encoded.select("same"), count, "link long, n long")
    others = encoded.select(F.explode("pairs").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    return plain.groupBy("link").agg(F.sum("n").alias("n")).unionByName(others)


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align both tokenizers' tokens in every text of ``docs`` (doc_id, text).

    Returns for each row: doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links that are the most frequent of their second id, ties
    included), count_sum (the links' counts in the corpus, added up) and
    groups_sha256, a digest of the groups written as ``a1,a2|b1;a3|b2``.

    A text that is null or empty, or whose tokens don't have its very bytes on
    both sides, has no tokens: its numbers are 0 and its digest is empty.
    Tokenizer files are looked for in the folder TOKENIZER_DIR unless given.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    pair = TokenPair(byte_level or os.path.join(folder, "byte_bpe_50k.json"), pieces or os.path.join(folder, "piece_bpe_32k.model"))
    loaded: list[Aligner] = []  # in each task

    def encode(texts: pa.Array, piece: pa.RecordBatch) -> list:
        if not loaded:
            loaded.append(Aligner(pair))
        return loaded[0](texts, piece)

    encoded = write_table(map_texts(docs, ["doc_id"], _ENCODED, encode), f"{run_folder(docs.sparkSession, 'alignment')}/encoded")
    counts = link_counts(encoded, pair).orderBy("link").toPandas()
    links, n = counts.link.to_numpy(np.int64), counts.n.to_numpy(np.int64)
    most = np.zeros(len(pair.b), np.int64)
    np.maximum.at(most, links % len(pair.b), n)
    best = n == most[links % len(pair.b)]
    same = pair.same.astype(np.int64) + np.arange(len(pair.a)) * len(pair.b)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros((2, batch.num_rows), np.int64)
            for name in ("same", "pairs"):
                column = batch.column(name)
                codes, at = column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
                found = np.searchsorted(links, same[codes] if name == "same" else codes)
                for row, values in zip(totals, (best, n)):
                    row += np.diff(np.concatenate([[0], np.cumsum(values[found], dtype=np.int64)])[at])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *map(pa.array, totals)], names=[*batch.schema.names[:-2], "n_best", "count_sum"])

    kept = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    kinds = ", ".join(f"{c} {encoded.schema[c].dataType.simpleString()}" for c in kept)
    summed = run_on_batches(encoded.select(*kept, "same", "pairs"), sums, f"{kinds}, n_best long, count_sum long")
    return summed.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
