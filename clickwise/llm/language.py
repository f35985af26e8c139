"""Language identification with a string kernel.

Two texts are alike if they share many short runs of letters, whatever the
runs' counts: the blended-spectrum presence kernel over runs of one to three
bytes, divided by the texts' own sizes. A few landmark texts stand for the
whole training set (Nyström), and a ridge regression for each language on
their kernel values decides. A batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.tables import map_texts
from clickwise.llm.textarrays import utf8

#: Training texts and landmarks, at the most.
SAMPLE = 4_000
LANDMARKS = 128
RIDGE = 1e-2
LONGEST = 3
#: Cells that runs are hashed to, and texts in a matrix product.
CELL_BITS = 14
BLOCK = 64
UNKNOWN = "und"

#: Letters in lower case; other ASCII characters only part words.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[65:91] += 32
_LETTERS[:65] = _LETTERS[91:97] = _LETTERS[123:128] = 32


def presence(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row for each text: which cells its runs of bytes fall into."""
    n = len(at) - 1
    found = np.zeros((n, 1 << CELL_BITS), bool)
    letters, rows = _LETTERS[data], np.repeat(np.arange(n, dtype=np.int64) << CELL_BITS, np.diff(at))
    ends = np.repeat(at[1:], np.diff(at))
    run = np.zeros(len(data), np.uint32)
    for size in range(LONGEST):
        run = run[:len(data) - size] * np.uint32(257) + letters[size:] + np.uint32(1)
        cells = (run * np.uint32(2654435761)) >> np.uint32(32 - CELL_BITS)
        whole = np.arange(len(run)) + size < ends[:len(run)]
        found.reshape(-1)[(rows[:len(run)] + cells)[whole]] = True
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # landmarks x cells, each divided by the root of its size
    weights: np.ndarray    # landmarks x languages

    def scores(self, found: np.ndarray) -> np.ndarray:
        kernel = found.astype(np.float32) @ self.landmarks.T
        return kernel / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1)) @ self.weights


def fit_language(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from up to ``sample`` of the documents with letters and a ``lang``, as many of each language.

    Each language has one document at least. They are drawn by a hash of id
    and text, so copies of a text are drawn like others, and repeated rows once.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    known = known.select("lang", "text", F.xxhash64("doc_id", "text").alias("draw"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).toPandas()
    each = max(1, sample // max(1, len(sizes)))
    # Somewhat more than needed are drawn, since the sizes are estimates.
    share = F.least(F.lit(1.0), F.lit(1.3 * each + 30) / F.col("n"))
    shares = docs.sparkSession.createDataFrame(sizes, "lang string, n long").select("lang", share.alias("share"))
    drawn = (known.join(F.broadcast(shares), "lang").where(F.shiftrightunsigned("draw", 11) < F.col("share") * float(1 << 53))
             .dropDuplicates(["lang", "draw"]))

    def pack(texts: pa.Array, _: pa.RecordBatch) -> list:
        data, at = utf8(texts)
        return [pa.array([np.packbits(presence(data[a:b], np.array([0, b - a]))).tobytes() for a, b in zip(at, at[1:])], pa.binary())]

    rows = map_texts(drawn, ["lang", "draw"], "found binary", pack).toPandas().sort_values(["lang", "draw"])
    rows = rows.groupby("lang").head(each).sort_values(["lang", "found"], kind="stable")
    languages = sorted(rows.lang.unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << CELL_BITS), np.float32), np.zeros((0, 0), np.float32))
    x = np.unpackbits(np.stack([np.frombuffer(f, np.uint8) for f in rows.found]), axis=1).astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
    y = np.where(rows.lang.to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    picked = np.concatenate([np.flatnonzero(y[:, k] > 0)[np.linspace(0, (y[:, k] > 0).sum() - 1, max(1, LANDMARKS // len(languages))).astype(int)]
                             for k in range(len(languages))])
    marks = x[np.unique(picked)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    use = values > 1e-6 * values.max()
    root = vectors[:, use] / np.sqrt(values[use])
    mapped = (x @ marks.T) @ root
    ridge = np.linalg.solve(mapped.T @ mapped + RIDGE * len(x) / len(languages) * np.eye(mapped.shape[1]), mapped.T @ y)
    return LanguageModel(languages, marks, (root @ ridge).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` (0 to 1) of every document.

    A text that is null or has no letter gets ``und`` and a score of 0, as do
    all texts if nothing was learned. Repeated rows are judged alike.
    """

    def identify(texts: pa.Array, piece: pa.RecordBatch) -> list:
        data, at = utf8(texts)
        best, sure = np.full(len(texts), -1), np.zeros(len(texts))
        for a in range(0, len(texts) if model.languages else 0, BLOCK):
            part = at[a:a + BLOCK + 1]
            scores = model.scores(presence(data[part[0]:part[-1]], part - part[0]))
            best[a:a + BLOCK], sure[a:a + BLOCK] = scores.argmax(1), np.clip((scores.max(1) + 1) / 2, 0, 1)
        lettered = piece.column("lettered").to_numpy(zero_copy_only=False)
        best[~lettered], sure[~lettered] = -1, 0
        names = np.array([*model.languages, UNKNOWN], object)
        return [pa.array(names[best], pa.string()), sure]

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return map_texts(docs.select("doc_id", "text", lettered.alias("lettered")), ["doc_id", "lettered"],
                     "lang_pred string, score double", identify).drop("lettered")
