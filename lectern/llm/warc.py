"""Write pages to WARC archives, the same bytes on every run, and read them back.

Records are sorted by page id and cut into ranges of ids (shards) by the bytes of all pages before them.
One task writes a shard, each record as a gzip member of its own, and starts a new file when the compressed
size is reached. Headers and digests are made anew from the payload. A file is written under a
temporary name and renamed when complete; the manifest, written last, names the files that count, so
what a lost task leaves behind is never read, and a repeated task writes the same files again.

Of pages with the same payload, the first is stored and the others refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.inputs import read_table
from lectern.session import cut_lineage, new_snapshot_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIRST_ID = -2 ** 63  # the place of a null id
MANIFEST = "file string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")
#: Bytes of payload handed on at once when reading.
BATCH_BYTES = 8 << 20


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI (file, hdfs, s3, gs, abfs)."""
    return fs.FileSystem.from_uri(os.path.abspath(re.sub("^file:/+", "/", folder))
                                  if folder.startswith("file:") or ":" not in folder else folder)


def record(kind: str, name: str, date: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{name}>", "WARC-Date": date, **headers,
             "WARC-Block-Digest": "sha256:" + hashlib.sha256(block).hexdigest(), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, turn: int, url: str | None, html: str | None, refers_to: int | None,
                date: str) -> bytes:
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = f"page:{'' if page_id is None else page_id}:{turn}"
    headers = {} if url is None else {"WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]|")}
    headers |= {"WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
                "Content-Type": "application/http;msgtype=response"}
    if refers_to is None:
        return record("response", name, date, headers, http + payload)
    return record("revisit", name, date, headers | {"WARC-Refers-To": f"<urn:page:{refers_to}:0>", "WARC-Profile": PROFILE}, http)


class ArchiveFile:
    """One archive, written under a temporary name until it is closed."""

    def __init__(self, folder: str, name: str, date: str):
        self.store, path = storage(folder)
        self.name, self.path, self.part = name, f"{path}/{name}", f"{path}/.{name}.{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.part, compression=None)
        self.records = self.bytes = 0
        self.add(record("warcinfo", f"file:{name}", date, {"WARC-Filename": name, "Content-Type": "application/warc-fields"},
                        b"software: lectern\r\nformat: WARC File Format 1.1\r\n"))
        self.records = 0

    def add(self, data: bytes) -> None:
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = member.compress(data) + member.flush()
        self.out.write(packed)
        self.bytes += len(packed)
        self.records += 1

    def close(self) -> tuple[str, int, int]:
        self.out.close()
        self.store.move(self.part, self.path)
        return self.name, self.records, self.bytes


def shard_starts(sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first id of each shard, given ``sizes(at, bytes)``. Pages of one id stay together.

    A shard ends with the page that fills it. Only one number for each shard is collected.
    """
    parts = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that a repeated task cannot move the borders between the parts.
    sizes = cut_lineage(sizes.groupBy("at").agg(F.sum("bytes").alias("bytes")).repartitionByRange(parts, "at")
                        .withColumn("part", F.spark_partition_id()))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.groupBy("part").agg(F.sum("bytes").alias("whole")) \
        .select("part", F.coalesce(F.sum("whole").over(earlier.orderBy("part")), F.lit(0)).alias("parts_before"))
    reached = sizes.join(F.broadcast(before), "part").withColumn(
        "reached", F.col("parts_before") + F.coalesce(F.sum("bytes").over(earlier.partitionBy("part").orderBy("at")), F.lit(0)))
    starts = reached.groupBy(F.floor(F.col("reached") / shard_bytes)).agg(F.min("at").alias("start"))
    return np.sort(np.array([r["start"] for r in starts.select("start").collect()] or [0], np.int64))


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = 64 << 20, roll_bytes: int = 16 << 20,
                   least_shared: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` under ``folder`` and return the manifest that was written there.

    A null page is an empty one. Of equal payloads of at least ``least_shared`` bytes, the smallest
    page id is the ``response``, and larger ids are ``revisit`` records without a payload. ``folder``
    must be new and shared by all machines.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        F.coalesce("page_id", F.lit(FIRST_ID)).alias("at"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = rows.select("page_id", "at", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    first = digests.where(F.col("bytes") >= least_shared).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where(F.col("last") > F.col("refers_to"))
    repeats = digests.join(first, "digest").where(F.col("page_id") > F.col("refers_to")).distinct()

    starts = spark.sparkContext.broadcast(shard_starts(digests.select("at", "bytes"), shard_bytes))

    @F.arrow_udf("int")
    def shard_of(at: pa.Array) -> pa.Array:
        return pa.array(np.maximum(np.searchsorted(starts.value, at.to_numpy(), "right") - 1, 0), pa.int32())

    # A page's reference travels as a row of its own, just before the page, so pages are shuffled once.
    both = rows.select("at", "page_id", "url", "html", F.lit(None).cast("long").alias("refers_to"),
                       F.sha2(payload, 256).alias("digest"), F.lit(1).alias("kind")) \
        .unionByName(repeats.select("at", "page_id", F.lit(None).cast("string").alias("url"),
                                    F.lit(None).cast("string").alias("html"), "refers_to", "digest", F.lit(0).alias("kind")))
    sorted_rows = (both.withColumn("shard", shard_of("at")).repartitionById(len(starts.value), "shard")
                   .sortWithinPartitions("shard", "at", "digest", "kind", "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, part, file, known, last, turn, done = None, 0, None, None, (), 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["kind"] == 0:
                    known = row
                    continue
                if row["shard"] != shard or file.bytes >= roll_bytes:
                    if file:
                        done.append(file.close())
                    part = part + 1 if row["shard"] == shard else 0
                    shard = row["shard"]
                    file = ArchiveFile(folder, f"pages-{shard:06d}-{part:04d}.warc.gz", date)
                turn = turn + 1 if last == (row["page_id"],) else 0
                last = (row["page_id"],)
                refers = known["refers_to"] if known and (known["page_id"], known["digest"]) == (row["page_id"], row["digest"]) else None
                file.add(page_record(row["page_id"], turn, row["url"], row["html"], refers, date))
        if file:
            done.append(file.close())
        columns = list(zip(*done)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                                          pa.array(columns[2], pa.int64())], ["file", "records", "bytes"])

    store, path = storage(folder)
    store.create_dir(path, recursive=True)
    sorted_rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, one at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode().rstrip("\r\n").partition(": ")
            headers[key] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record is cut short")
        yield headers, block


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row for every page in the files that ``manifest`` names; ``payload`` is null for a revisit.

    ``url`` is as in the archive: characters that a URI cannot hold are percent-encoded.
    """
    def read(batches):
        store, path = storage(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in read_records(stream):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        page = headers["WARC-Record-ID"].split(":")[2]
                        refers = headers.get("WARC-Refers-To")
                        rows.append({
                            "page_id": int(page) if page else None, "url": headers.get("WARC-Target-URI"),
                            "record_type": headers["WARC-Type"], "refers_to": int(refers.split(":")[2]) if refers else None,
                            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                            "payload": None if refers else payload})
                        size += len(block)
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    files = manifest.select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages, read the archives back and describe each record by what was read.

    Length and digest of a stored payload are taken from the payload itself.
    """
    read = read_archives(write_archives(pages, folder), folder)
    return read.select("page_id", F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
                       F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to", "url")


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_pages(read_table(spark, data_dir, "pages"), new_snapshot_path(spark, "page_archives"))
