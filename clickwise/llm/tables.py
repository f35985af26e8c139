"""Helpers that the text operators share: per-text columns, samples, job tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.llm.textarrays import pieces


def run_on_batches(docs: DataFrame, run: Callable, schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` whose tasks also look for this package where the driver has it.

    On a cluster without that folder, the package comes with the job as usual.
    """
    docs.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return docs.mapInArrow(run, schema)


def map_texts(docs: DataFrame, keep: list[str], columns: str,
              compute: Callable[[pa.Array, pa.RecordBatch], list], text: str = "text") -> DataFrame:
    """Add columns that are computed from many texts at once.

    Returns the columns ``keep`` of ``docs`` and those of ``columns`` (a schema
    string). ``compute`` gets an Arrow column of texts and the record batch with
    the kept columns, and returns an array for each new column. Other columns
    of ``docs`` are not read, so their names can't clash.
    """
    new = T._parse_datatype_string(columns)
    schema = T.StructType([docs.schema[k] for k in keep] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "_text"):
            made = compute(piece.column("_text"), piece)
            kept = [piece.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*kept, *(x if isinstance(x, pa.Array) else pa.array(x) for x in made)],
                                             names=schema.names)

    return run_on_batches(docs.select(*[F.col(k) for k in keep], F.col(text).alias("_text")), run, schema)


def filter_texts(docs: DataFrame, keeps: Callable[[pa.Array], np.ndarray], text: str = "text") -> DataFrame:
    """The rows whose text passes, with all their columns as they were."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            yield piece.filter(pa.array(keeps(piece.column(text))))

    return run_on_batches(docs, run, docs.schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """About ``most`` labelled texts at the most, as (key, text, label).

    The sample is drawn from the labels by a hash of the key, so it is the same
    in every run; being bounded, it can be sent to all tasks, and the texts
    are not shuffled. Rows without a label are left out; of several labels for
    a key the highest counts.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    share = min(1.0, most / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(drawn), key).withColumnRenamed("_label", label)
