"""WARC archives of web pages, written in order by many tasks and read back record by record.

Pages are cut into shards by page_id such that each holds about as many bytes; the cut depends on the table alone. A
shard is written in id order, and a new file begins once the current one has ``file_bytes`` compressed bytes. Tasks
write under temporary names of their own; a manifest lists the files of those that succeeded, and only these get their
final names. Running it again gives the same files.
"""

from __future__ import annotations

import base64
import gzip
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.common import sized_broadcast
from sensorframe.llm.files import create, publish, read

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "temporary string, file string, shard int, records long, bytes long, first_id long, last_id long"
SPACE_ID = 0x7A3C5B1E_9D2F_8000 << 64 | 1 << 127  # the upper half of record ids; the lower half is the page_id


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=SPACE_ID | page_id % (1 << 64))}>"


def page_of(record: str) -> int:
    low = uuid.UUID(record[10:-1]).int % (1 << 64)
    return low - (1 << 64) if low >> 63 else low


def digest(data: bytes) -> str:
    return base64.b32encode(sha1(data).digest()).decode()


def record(page_id: int, url: str, payload: bytes, original: int | None, date: str) -> bytes:
    """One record with fresh headers; a revisit (``original`` is set) has the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": record_id(page_id), "WARC-Date": date,
            "WARC-Target-URI": "".join(url.split()) or "about:blank"}
    if original is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(original)}
    head |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
             "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member of its own, without a time stamp."""
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """page_id, url, html and original: the page whose equal payload of at least ``least_bytes`` is kept, if another."""
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.where(F.octet_length("html") >= least_bytes).select("page_id", F.unhex(F.sha1("html")).alias("sha"))
    kept = digests.groupBy("sha").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(kept, "sha").where("page_id != original").select("page_id", "sha", "original").distinct().checkpoint()
    # A page_id may stand for several payloads, so the payload decides too.
    sha = F.when(F.octet_length("html") >= least_bytes, F.unhex(F.sha1("html")))
    return rows.withColumn("sha", sha).join(sized_broadcast(revisits, revisits.count()), ["page_id", "sha"], "left").drop("sha")


def cuts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """First page_ids of all shards but the first: a shard begins where the bytes of all smaller ids fill the ones before.

    The ids are summed up in ranges, each from where the ranges before it end, so any spread of ids gives even shards.
    """
    sizes = pages.groupBy("page_id").agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 600).alias("bytes"))
    sizes = sizes.repartitionByRange("page_id").withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = lambda window: F.coalesce(F.sum("bytes").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = sizes.groupBy("range").agg(F.sum("bytes").alias("bytes")).select("range", earlier(Window.orderBy("range")).alias("base"))
    placed = sizes.withColumn("before", earlier(Window.partitionBy("range").orderBy("page_id"))).join(F.broadcast(ranges), "range")
    starts = placed.groupBy(F.floor((F.col("base") + F.col("before")) / shard_bytes).alias("shard")).agg(F.min("page_id").alias("first"))
    return np.sort(np.array([r["first"] for r in starts.select("first").collect()], np.int64))[1:]


def write_warc(pages: DataFrame, folder: str, date: str, least_bytes: int = 0, shard_bytes: int = 1 << 26, file_bytes: int = 1 << 25) -> DataFrame:
    """Writes every row of ``pages`` (page_id, url, html) to ``folder`` and returns the manifest.

    Null pages and urls count as empty. Rows with a null page_id are left out; repeated rows are written once each.
    An empty table gives an empty manifest.
    """
    pages = pages.where("page_id is not null")
    starts = cuts(pages, shard_bytes)  # one number for each shard
    shared = pages.sparkSession.sparkContext.broadcast(starts)

    @F.arrow_udf("int")
    def shard(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shared.value, ids.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt, out, row = uuid.uuid4().hex, None, None

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([row], schema=SCHEMA)

        number = 0
        for batch in batches:
            for page_id, url, html, original, at in zip(*(c for c in batch.select(["page_id", "url", "html", "original", "shard"]).columns)):
                at, page_id = at.as_py(), page_id.as_py()
                if out and (row["shard"] != at or row["bytes"] >= file_bytes):
                    yield close()
                    number = number + 1 if row["shard"] == at else 0
                    out = None
                if not out:
                    name = f"pages-{at:06d}-{number:04d}.warc.gz"
                    row = {"temporary": f"{folder}/_temporary/{attempt}-{name}", "file": f"{folder}/{name}", "shard": at, "records": 0, "bytes": 0, "first_id": page_id}
                    out = create(row["temporary"])
                data = member(record(page_id, url.as_py(), html.as_py().encode(), original.as_py(), date))
                out.write(data)
                row |= {"records": row["records"] + 1, "bytes": row["bytes"] + len(data), "last_id": page_id}
        if out:
            yield close()

    def name_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                publish(row["temporary"], row["file"])
            yield batch

    rows = with_originals(pages, least_bytes).withColumn("shard", shard("page_id"))
    (rows.repartitionById(len(starts) + 1, F.col("shard")).sortWithinPartitions("shard", "page_id", "url", "html")
     .mapInArrow(write, MANIFEST).write.parquet(f"{folder}/_manifest"))
    spark = pages.sparkSession
    written = spark.read.parquet(f"{folder}/_manifest")
    written.mapInArrow(name_files, MANIFEST).write.format("noop").mode("overwrite").save()
    return written.drop("temporary")


SCHEMA = pa.schema([("temporary", pa.string()), ("file", pa.string()), ("shard", pa.int32()), ("records", pa.int64()), ("bytes", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64())])
FOUND = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive; a wrong digest or a broken record is an error."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or head["WARC-Block-Digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        yield head, block


def read_warc(manifest: DataFrame) -> DataFrame:
    """One row for each record of the manifest's files: what it says of its page, with payload digests checked."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].to_pylist():
                rows = []
                with read(file) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for head, block in records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        of = head.get("WARC-Refers-To")
                        found = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if of is None and digest(payload) != found:
                            raise ValueError(f"wrong payload in {head['WARC-Record-ID']}")
                        rows.append((page_of(head["WARC-Record-ID"]), head["WARC-Target-URI"], int(http.rpartition(b"Content-Length: ")[2]), found, head["WARC-Type"], of and page_of(of)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), FOUND)], schema=FOUND)

    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(scan, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")
