"""Web archives: pages written as WARC 1.1 records, and read back whole.

Equal payloads are stored once: the page with the greatest id is a response
record, and the others are short revisit records that refer to it. Bodies are
framed in chunks as a web server sends them, and a record over a size limit is
cut into segments: its first record, and continuations that name the first.

Reading goes the other way. Spark splits an archive at blank lines, and tasks
put its records together by their stated lengths, one at a time. Continuations
are grouped by the record that they name, ordered by segment number, and
checked against the total length; then the chunks are decoded and the payload
is checked against its digest.

Archives are compressed, so that Spark reads each file from its start; write
and read files of moderate size to spread the work.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.tables import run_on_batches
from clickwise.session import run_folder
from clickwise.sources.tables import write_table

#: Longer record blocks are cut into segments.
SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4 * 1024
#: A payload in a greater share of the pages than one in this many is frequent, so there are no more frequent ones than this.
MOST_FREQUENT = 10_000
#: Records that a task hands on at once, unless one alone is larger.
BATCH_BYTES = 8_000_000

#: Parts a record's header from its block, and ends each record.
BLANK = b"\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

RECORD = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
          "origin string, segment int, total_length long, block binary")
PAGE = ("id string, record_type string, target_uri string, payload_digest string, payload_bytes long, "
        "refers_to string, payload binary, intact boolean")


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(page: str | None, digest: str) -> str:
    """A record's own name: the page's id and the payload's digest."""
    return f"urn:page:{quote(page or '', safe='')}:{digest}"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP's chunked transfer framing."""
    parts = [payload[k:k + size] for k in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked framing; None where the framing is broken or cut short."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"[0-9a-fA-F]+", body[at:end]) if end >= 0 else None
        if size is None:
            return None
        length = int(size[0], 16)
        if not length:
            return b"".join(parts)
        at = end + 2 + length + 2
        if body[at - 2:at] != b"\r\n":
            return None
        parts.append(body[end + 2:at - 2])


def records_of(page: str | None, uri: str | None, payload: bytes, refers_to: str | None, date: str, most: int) -> Iterator[bytes]:
    """A page's records, each without the blank line that ends it."""
    digest = sha1(payload)
    name = record_uri(page, digest)
    revisit = refers_to is not None
    block = HTTP + (b"Content-Length: %d" % len(payload) + BLANK if revisit else b"Transfer-Encoding: chunked" + BLANK + chunked(payload))
    segments = [block[k:k + most] for k in range(0, len(block), most)]
    for k, segment in enumerate(segments, 1):
        fields = {
            "WARC-Type": "continuation" if k > 1 else "revisit" if revisit else "response",
            "WARC-Record-ID": f"<{name}{f':{k}' if k > 1 else ''}>",
            "WARC-Date": date,
            "WARC-Target-URI": quote(uri, safe="!#$%&'()*+,/:;=?@[]~") if uri else None,
            "WARC-Payload-Digest": f"sha1:{digest}" if k == 1 else None,
            "WARC-Refers-To": f"<{record_uri(refers_to, digest)}>" if revisit and k == 1 else None,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit and k == 1 else None,
            "WARC-Segment-Number": k if len(segments) > 1 else None,
            "WARC-Segment-Origin-ID": f"<{name}>" if k > 1 else None,
            "WARC-Segment-Total-Length": len(block) if k == len(segments) > 1 else None,
            "Content-Type": "application/http;msgtype=response" if k == 1 else None,
            "Content-Length": len(segment),
        }
        lines = ["WARC/1.1", *(f"{key}: {value}" for key, value in fields.items() if value is not None)]
        yield "\r\n".join(lines).encode() + BLANK + segment


def with_revisits(pages: DataFrame, folder: str) -> DataFrame:
    """Add ``refers_to``: of the pages with the same ``payload``, the greatest id, unless it is the page's own.

    Payloads that many pages share are looked up in each task, so that their
    pages don't meet in one; there are ``MOST_FREQUENT`` of those at the most.
    """
    keyed = pages.withColumn("_digest", F.sha1("payload"))
    shared = write_table(keyed.groupBy("_digest").agg(F.max("id").alias("_first"), F.count("*").alias("_n")).where("_n > 1"), f"{folder}/payloads")
    often = F.col("_n") * MOST_FREQUENT > pages.count()
    frequent, others = F.broadcast(shared.where(often).drop("_n")), shared.where(~often).drop("_n")
    matched = keyed.join(frequent, "_digest").unionByName(
        keyed.join(frequent, "_digest", "left_anti").join(others, "_digest", "left"), allowMissingColumns=True)
    return matched.select(*pages.columns, F.when(~F.col("id").eqNullSafe(F.col("_first")), F.col("_first")).cast("string").alias("refers_to"))


def write_archive(pages: DataFrame, path: str, date: datetime | None = None, most: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (id, uri, payload as binary) as compressed WARC files in the new folder ``path``.

    A null payload is an empty one; a page without an id or address is written
    without it. Pages that share id and payload have equal records.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    marked = with_revisits(pages, run_folder(pages.sparkSession, "web_archive")).withColumn("id", F.col("id").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, size = [], 0
            for page, uri, payload, refers_to in zip(*(batch.column(k) for k in ("id", "uri", "payload", "refers_to"))):
                for record in records_of(page.as_py(), uri.as_py(), payload.as_py(), refers_to.as_py(), stamp, most):
                    made.append(record)
                    size += len(record)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict({"record": pa.array(made, pa.binary())})
                    made, size = [], 0
            yield pa.RecordBatch.from_pydict({"record": pa.array(made, pa.binary())})

    records = run_on_batches(marked, run, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", BLANK.decode()).option("compression", "gzip").text(path)


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of one archive, as header fields (in lower case) and block.

    A record that is cut short at the archive's end is left out, as is what
    doesn't begin like a record.
    """
    held, need, fields = bytearray(), 0, None
    for chunk in chunks:
        held += chunk + BLANK
        while held:
            if fields is None:
                end = held.find(BLANK)
                if end < 0:
                    break
                first, *lines = bytes(held[:end]).decode("utf-8", "replace").lstrip("\r\n").split("\r\n")
                del held[:end + len(BLANK)]
                if not first.startswith("WARC/"):
                    continue
                fields = {key.strip().lower(): value.strip() for key, _, value in (line.partition(":") for line in lines)}
                need = int(fields.get("content-length", "0"))
            if len(held) < need + len(BLANK):
                break
            yield fields, bytes(held[:need])
            del held[:need + len(BLANK)]
            fields = None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the compressed archives in ``path``, segments apart: columns of ``RECORD``."""
    chunks = (spark.read.option("lineSep", BLANK.decode()).option("pathGlobFilter", "*.gz").text(path)
              .select(F.col("value").cast("binary").alias("chunk"), F.col("_metadata.file_path").alias("file")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def files() -> Iterator[Iterator[bytes]]:
            """The chunks of each file; a task may read several, one after the other."""
            rows = ((file, chunk.as_py()) for batch in batches for file, chunk in zip(batch.column("file").to_pylist(), batch.column("chunk")))
            ahead = next(rows, None)

            def one(file: str) -> Iterator[bytes]:
                nonlocal ahead
                while ahead is not None and ahead[0] == file:
                    yield ahead[1]
                    ahead = next(rows, None)

            while ahead is not None:
                yield one(ahead[0])

        made, size = [], 0
        for file in files():
            for fields, block in split_records(file):
                name = lambda key: fields[key].strip("<>") if key in fields else None
                number = lambda key: int(fields[key]) if key in fields else None
                made.append((name("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-payload-digest"),
                             name("warc-refers-to"), name("warc-segment-origin-id"), number("warc-segment-number"), number("warc-segment-total-length"), block))
                size += len(block)
                if size > BATCH_BYTES:
                    yield as_batch(made, RECORD)
                    made, size = [], 0
        yield as_batch(made, RECORD)

    return run_on_batches(chunks, run, RECORD)


def as_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    names, types = zip(*(column.split() for column in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=names)


def reassemble(records: DataFrame) -> DataFrame:
    """Put segmented records together: columns of ``RECORD`` that describe the record, and ``blocks`` in order.

    ``blocks`` is null where a segment is missing, two differ, or the lengths
    don't add up to the total. A record stored more than once comes back as often.
    """
    about = ["record_id", "record_type", "target_uri", "payload_digest", "refers_to"]
    whole = records.where("segment is null").select(*about, F.array("block").alias("blocks"))
    parts = (records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id"))
             .agg(*[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in about[1:]],
                  F.max("total_length").alias("total"), F.sum((F.col("segment") == 1).cast("int")).alias("copies"),
                  F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts")))
    in_order = F.transform("parts", lambda p: p.segment) == F.sequence(F.lit(1), F.size("parts"))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p.block))
    joined = parts.where("copies > 0").select(*about, F.when(in_order & (length == F.col("total")), F.col("parts.block")).alias("blocks"),
                                              F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"))
    return whole.unionByName(joined.drop("copy"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages stored in ``path`` by ``write_archive``: columns of ``PAGE``.

    ``refers_to`` is the id of the page whose response a revisit repeats.
    ``payload`` is null for revisits and where it is damaged; ``intact`` tells
    whether a response's payload has the stated digest. ``payload_bytes`` and
    ``payload_digest`` (bare) are those of the full payload for revisits too.
    """

    def page(record: dict) -> tuple:
        id_of = lambda name: (unquote(name.split(":")[2]) or None) if name else None
        digest = (record["payload_digest"] or "").removeprefix("sha1:")
        head, _, body = b"".join(record["blocks"] or []).partition(BLANK)
        fields = dict(re.findall(rb"(?m)^([\w-]+): *([^\r\n]*)", head.lower()))
        payload, length = None, None
        if record["record_type"] == "revisit":
            length = int(fields.get(b"content-length", b"0"))
        elif record["blocks"]:
            payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
            payload = payload if payload is not None and sha1(payload) == digest else None
            length = None if payload is None else len(payload)
        intact = length is not None
        return id_of(record["record_id"]), record["record_type"], record["target_uri"], digest, length, id_of(record["refers_to"]), payload, intact

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, max(batch.num_rows, 1), 500):
                yield as_batch([page(r) for r in batch.slice(k, 500).to_pylist()], PAGE)

    return run_on_batches(reassemble(read_records(spark, path)), run, PAGE)
