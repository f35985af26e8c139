"""The online feature store: the current row of each user and product, kept while a stream runs.

The store is a set of folders that together hold its rows. A micro-batch adds
one; when there are many, they are merged into one, with the current row of
each pair. A small state file names the folders that count, and is written
last: readers see the store before a change or after it, never in between.
A batch that is written again after a restart only adds rows that are there
already, which changes nothing.

Folders that no reader needs are removed, if this very run has made them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators.features import KEYS, ranked
from clickwise.schemas import FEATURE_COLUMNS
from clickwise.sources.tables import literal_rows, read_if_exists, write_table

STORED = [*FEATURE_COLUMNS, "created_timestamp"]
#: Folders that a reader has to look into at the most.
MOST_PARTS = 8


def current_rows(rows: DataFrame) -> DataFrame:
    """Each pair's row with the latest event, with the earliest write time of its copies; rows without an id are left out."""
    known = rows.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    best = known.groupBy(*KEYS).agg(F.min(F.struct(ranked(rows).alias("row"), "created_timestamp")).alias("best"))
    return best.select(*KEYS, *[F.col("best.row")[c].alias(c) for c in FEATURE_COLUMNS if c not in KEYS], "best.created_timestamp")


class OnlineStore:
    """Reads and keeps the store in the folder ``root``; only one stream may write to it at a time."""

    def __init__(self, spark: SparkSession, root: str, most_parts: int = MOST_PARTS):
        self.spark, self.root, self.most_parts = spark, root, most_parts
        self.made: set[str] = set()
        self.unused: list[str] = []

    def state(self) -> tuple[int, list[str]]:
        """The number of the newest state and its folders."""
        states = read_if_exists(self.spark, f"{self.root}/state/*")
        newest = None if states is None else states.orderBy(F.desc("number")).first()
        return (-1, []) if newest is None else (newest["number"], newest["parts"].split(","))

    def read(self) -> DataFrame | None:
        """The current row of every pair, or None before the first write."""
        _, parts = self.state()
        return current_rows(self.spark.read.parquet(*[f"{self.root}/{p}" for p in parts])) if parts else None

    def add(self, rows: DataFrame) -> None:
        """Make ``rows`` (columns of ``STORED``) count at once, and merge the folders if there are many."""
        number, parts = self.state()
        parts = [*parts, self._write(current_rows(rows))]
        merged = len(parts) > self.most_parts
        old = parts if merged else []
        if merged:
            parts = [self._write(current_rows(self.spark.read.parquet(*[f"{self.root}/{p}" for p in parts])))]
        state = f"state/{number + 1}-{uuid.uuid4().hex}"
        literal_rows(self.spark, [("number", "bigint"), ("parts", "string")], [(number + 1, ",".join(parts))]).write.parquet(f"{self.root}/{state}")
        self.made.add(state)
        if merged:
            # What the merge before this one replaced may go now: readers that started then had a whole round's time.
            self._remove(self.unused)
            self.unused = [folder for folder in self.made if folder in old or folder.startswith("state/") and folder != state]

    def _write(self, rows: DataFrame) -> str:
        folder = f"part/{uuid.uuid4().hex}"
        write_table(rows, f"{self.root}/{folder}")
        self.made.add(folder)
        return folder

    def _remove(self, folders: list[str]) -> None:
        """Remove folders that this object has made."""
        jvm = self.spark._jvm
        for folder in folders:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            self.made.discard(folder)


def start_upkeep(history: DataFrame, store: OnlineStore, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Keep ``store`` current with a stream of feature rows; runs every ``interval``, or once over all there is."""
    writer = history.select(*STORED).writeStream.foreachBatch(lambda batch, _: store.add(batch)).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()
