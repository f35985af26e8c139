"""Quality rules: boosted trees over statistics of each document.

Fixed rules first reject texts that are very short or mostly repeat
themselves. Trees learned from quality labels judge the rest by rates of
symbols, repeats, capitals and the like. For the rates that can only speak
against a text, the trees may only lower the score as the rate rises.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickwise.llm.boosting import Trees, fit_trees, sigmoid
from clickwise.llm.tables import labelled_sample, map_texts
from clickwise.llm.textarrays import EXACT, Words, find_words, mix, per_row, spans_hash, utf8, windows

#: Labelled documents to learn from, at the most.
SAMPLE = 30_000
LEAST_WORDS = 50
MOST_REPEATED = 0.5

#: Features, and whether more of them may only raise (1) or lower (-1) the quality.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "duplicate_lines": -1, "repeated_words": -1,
            "capitals": 0, "exclamations": -1, "bars": -1, "stops": 0, "digits": 0, "lines": 0, "same_as_before": -1}


def byte_set(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOLS = byte_set(b"#*$%&|<>")
CONTINUES = byte_set(bytes(range(0x80, 0xC0)))


def repeats(keys: np.ndarray, later_only: bool) -> np.ndarray:
    """Which keys occur more than once; with ``later_only``, not their first place."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:]] |= same
    if not later_only:
        found[order[:-1]] |= same
    return found


def duplicate_lines(data: np.ndarray, at: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each text: lines with a word that equal an earlier line, and all lines with a word."""
    cuts = np.flatnonzero(data == 10)
    starts = np.union1d(at[:-1][np.diff(at) > 0], cuts + 1)
    starts = starts[starts < len(data)]
    rows = np.searchsorted(at, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), at[rows + 1])
    ends = ends - ((ends > starts) & (data[ends - 1] == 10))
    worded = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends, rows = starts[worded], ends[worded], rows[worded]
    again = repeats(spans_hash(data, starts, ends) ^ mix(rows), later_only=True)
    n = len(at) - 1
    return np.bincount(rows[again], minlength=n), np.bincount(rows, minlength=n)


def statistics(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Counts for each text, and its row of ``FEATURES``."""
    data, at = utf8(texts)
    words = find_words(data, at)
    hashes, n_words = spans_hash(data, words.starts, words.ends, EXACT), words.counts
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    begins = ~CONTINUES[data]
    word_chars = per_row(begins & (np.cumsum(inside[:-1]) > 0), at)
    if len(hashes):
        runs, first = windows(hashes, words, 3)
        whole = np.repeat(n_words >= 3, n_words)[first]
        runs, first = runs[whole], first[whole]
        twice = np.zeros(len(hashes), bool)
        twice[first] = repeats(runs ^ mix(words.rows[first]), later_only=False)
        covered = cover(twice)
        n_repeat = np.bincount(words.rows[covered], minlength=len(texts))
        before = np.append(False, hashes[1:] == hashes[:-1])
        before[words.at[:-1][n_words > 0]] = False
        n_before = np.bincount(words.rows[before], minlength=len(texts))
    else:
        n_repeat = n_before = np.zeros(len(texts), np.int64)
    n_duplicate, n_lines = duplicate_lines(data, at, words)
    counts = {"word_chars": word_chars, "n_symbols": per_row(SYMBOLS[data], at), "n_dup_lines": n_duplicate,
              "n_repeat_words": n_repeat, "n_words": n_words}
    rate = lambda of: per_row(byte_set(of)[data], at) / np.maximum(word_chars, 1)
    w = np.maximum(n_words, 1)
    features = np.stack([np.log1p(n_words), word_chars / w, counts["n_symbols"] / w, n_duplicate / np.maximum(n_lines, 1),
                         n_repeat / w, rate(bytes(range(65, 91))), rate(b"!"), rate(b"|"), rate(b".,;:"), rate(b"0123456789"),
                         n_lines / w, n_before / w], 1)
    return counts, features


def cover(starts: np.ndarray) -> np.ndarray:
    """The words of all three-word runs that begin at the flagged words."""
    covered = starts.copy()
    covered[1:] |= starts[:-1]
    covered[2:] |= starts[:-2]
    return covered


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Learn from up to about ``sample`` labelled documents (``quality`` 0 or 1)."""
    drawn = labelled_sample(docs, labels, "quality", sample)
    rows = map_texts(drawn, ["doc_id", "quality"], "features array<double>",
                     lambda texts, _: [pa.array(list(statistics(texts)[1]), pa.list_(pa.float64()))]).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    x = np.stack(rows.features) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit_trees(x, rows.quality.to_numpy(float), list(FEATURES.values()), trees=80, depth=4)


def quality_rules(docs: DataFrame, model: Trees) -> DataFrame:
    """Judge every document: doc_id, the counts, ``quality`` (0 to 1) and the verdicts.

    ``base_failed``: under 50 words, or over half of the words in repeated
    three-word runs. ``kept``: not so, and the trees give a quality of one half
    at least. A null text is an empty one and fails. Repeated rows are judged
    alike, each on its own.
    """

    def judge(texts: pa.Array, _: pa.RecordBatch) -> list:
        counts, features = statistics(texts)
        quality = sigmoid(model.margin(features))
        failed = (counts["n_words"] < LEAST_WORDS) | (counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
        return [*(x.astype(np.int64) for x in counts.values()), quality, failed, ~failed & (quality >= 0.5)]

    return map_texts(docs, ["doc_id"], "word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "n_words long, quality double, base_failed boolean, kept boolean", judge)
