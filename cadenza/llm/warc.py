"""WARC archives of web pages with a two-level index of captures.

Archives are written by parallel tasks, one compressed record for each page.
A payload that occurs more than once is kept once, and the other captures
revisit it.  The index has a line for each capture, sorted by a key that
starts with the reversed host, so a site's pages are neighbours.  Its lines are
compressed in blocks, and a sparse directory has the first key of each block:
a look-up searches the directory, reads one block and then the records it
names, each by its range of bytes.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.bloom import join_few
from cadenza.llm.storage import use_small_batches

BLOCK_LINES = 2000
#: Bytes of archives that one task reads back at most.
READ_BYTES = 64 << 20
CAPTURE = "key string, page_id long, file string, offset long, length long"
BLOCK = "first_key string, file string, offset long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: ``org,example)/path?query``, without scheme and fragment."""
    host, slash, path = re.sub(r"^[^:/?#]*://|#.*$", "", url or "", flags=re.S).partition("/")
    return quote(",".join(reversed(host.lower().split("."))) + ")" + slash + path, safe="!-~" + "".join(map(chr, range(33, 127))))


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_record(page_id: int | None, url: str | None, payload: bytes, revisits: int | None, is_revisit: bool, date: str) -> bytes:
    """One compressed record; a revisit has the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest_of(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='%' + ''.join(map(chr, range(33, 127))))}")
    if is_revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_name(revisits)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def read_record(data: bytes) -> dict:
    """Fields of one compressed record, as in RECORD; the payload of a revisit is None."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload), digest_of(payload)) != (stated, digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't have its stated length and digest")

    def number(field: str) -> int | None:
        found = re.search(r"-?\d+", fields.get(field, ""))
        return int(found[0]) if found else None

    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": stated, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload}


class _Output:
    """A file of this task attempt; what a lost attempt leaves is in no index."""

    def __init__(self, folder: str, kind: str):
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        context = TaskContext.get()
        self.name = f"{context.partitionId():05d}-{context.taskAttemptId()}.{kind}"
        self.stream, self.offset = files.open_output_stream(f"{path}/{self.name}", compression=None), 0

    def add(self, data: bytes) -> tuple[str, int, int]:
        self.stream.write(data)
        self.offset += len(data)
        return self.name, self.offset - len(data), len(data)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as archives and their index below ``folder``.

    Among pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id is a response and the others revisit it; smaller
    payloads are all responses.  A NULL html is an empty payload, a NULL url has
    an empty key.  Rows that share the smallest page_id of a payload are all
    responses.  Pages have no time of their own, so all records bear the time of
    writing.
    """
    use_small_batches(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    # Ids and digests decide; payloads move only for pages that revisit another, and by their own id.
    pages = pages.select(F.col("page_id").alias("doc_id"), F.xxhash64("html").alias("text_id"), "url", "html")
    ids = pages.where(F.octet_length("html") >= least_bytes).select("doc_id", "text_id", F.sha2("html", 256).alias("same"))
    repeated = ids.groupBy("same").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = ids.join(repeated, "same").where(~F.col("doc_id").eqNullSafe(F.col("first"))).select(
        "doc_id", "text_id", F.struct("first").alias("revisits")).distinct()
    planned = join_few(pages, revisits, "revisits").select(
        F.col("doc_id").alias("page_id"), "url", "html", "revisits.first", F.col("revisits").isNotNull().alias("revisit"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = None
        for batch in batches:
            captures = []
            for page_id, url, html, revisits, is_revisit in zip(*(column.to_pylist() for column in batch.columns)):
                output = output or _Output(f"{folder}/archives", "warc.gz")
                captures.append((url_key(url), page_id, *output.add(write_record(page_id, url, html.encode(), revisits, is_revisit, date))))
            yield _batch(CAPTURE, captures)
        if output:
            output.stream.close()

    planned.mapInArrow(write, CAPTURE).write.parquet(f"{folder}/captures")

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output, lines, blocks = None, [], []

        def block() -> None:
            nonlocal output
            output = output or _Output(f"{folder}/index", "cdx.gz")
            blocks.append((lines[0].partition(" ")[0], *output.add(gzip.compress("\n".join(lines).encode(), mtime=0))))
            lines.clear()

        for batch in batches:
            for key, *place in zip(*(column.to_pylist() for column in batch.columns)):
                lines.append(f"{key} {json.dumps(place)}")
                if len(lines) == BLOCK_LINES:
                    block()
        if lines:
            block()
        if output:
            output.stream.close()
        yield _batch(BLOCK, blocks)

    captures = pages.sparkSession.read.schema(CAPTURE).parquet(f"{folder}/captures")
    order = ("key", "page_id", "file", "offset")
    captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(index, BLOCK).write.parquet(f"{folder}/directory")


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


class Archives:
    """Ranges of bytes of the files below ``folder``, each file opened once."""

    def __init__(self, folder: str):
        self.files, self.path = FileSystem.from_uri(folder)
        self.name, self.open = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            if self.open:
                self.open.close()
            self.name, self.open = name, self.files.open_input_file(f"{self.path}/{name}")
        return self.open.read_at(length, offset)

    def captures(self, block: tuple[str, int, int]) -> list[tuple]:
        """(key, page_id, file, offset, length) of each line of an index block."""
        name, offset, length = block
        lines = gzip.decompress(self.read(f"index/{name}", offset, length)).decode().split("\n")
        return [(key, *json.loads(place)) for key, _, place in (line.partition(" ") for line in lines)]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records below ``folder``, found through the index; columns as in RECORD."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = Archives(folder)
        for batch in batches:
            for block in zip(*(batch.column(name).to_pylist() for name in ("file", "offset", "length"))):
                captures = sorted(archives.captures(block), key=lambda c: c[2:])  # each archive from front to back
                for i in range(0, len(captures), 200):
                    records = [read_record(archives.read(f"archives/{name}", at, size)) for _, _, name, at, size in captures[i:i + 200]]
                    yield _batch(RECORD, [tuple(record.values()) for record in records])

    directory = spark.read.schema(BLOCK).parquet(f"{folder}/directory")
    total = spark.read.schema(CAPTURE).parquet(f"{folder}/captures").agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    # A task for each core, if there is a MB for it, and more once each would have over READ_BYTES.
    tasks = max(1, -(-total // READ_BYTES), min(total >> 20, spark.sparkContext.defaultParallelism))
    return directory.repartition(tasks, "file", "offset").mapInArrow(read, RECORD)


def look_up(spark: SparkSession, folder: str, url: str) -> list[dict]:
    """All captures of one URL: the sparse directory leads to its blocks, and these to its records."""
    key, directory, archives = url_key(url), spark.read.schema(BLOCK).parquet(f"{folder}/directory"), Archives(folder)
    # Equal keys may fill several blocks, the first of which may begin with a smaller key.
    before = directory.where(F.col("first_key") < key).orderBy(F.desc("first_key"), F.desc("file"), F.desc("offset")).limit(1)
    found = []
    for block in [*before.collect(), *directory.where(F.col("first_key") == key).collect()]:
        captures = archives.captures(block[1:])
        a, b = bisect.bisect_left(captures, key, key=lambda c: c[0]), bisect.bisect_right(captures, key, key=lambda c: c[0])
        found += [read_record(archives.read(f"archives/{name}", at, size)) for _, _, name, at, size in captures[a:b]]
    return found


def archive_report(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` below ``folder`` and return what each record says when read back, without payloads."""
    write_archives(pages, folder, least_bytes)
    return read_archives(pages.sparkSession, folder).drop("url", "payload")
