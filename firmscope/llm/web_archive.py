"""Web archives (WARC 1.1): a sharded writer that gives the same files for the same records, and a reader.

Records are cut into shards of about equal payload in the order of their keys.  A task writes a
shard's records, each compressed on its own, under a temporary name and renames each file when it is
full.  The archive exists once Spark has committed its manifest, which names the files that count.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.llm.scratch import Scratch
from firmscope.operators.ranking import running_sums

VERSION = "WARC/1.1"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:record:"
MANIFEST = "file string, records long, first_key long, last_key long, bytes long, sha256 string"


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store that ``path`` is in, and the path there; any store that Arrow knows will do."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if it ``refers_to`` another one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    name = f"{RECORD}{'' if key is None else key}"
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or name)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{RECORD}{refers_to}>"}
    lines = "".join(f"{field}: {value}\r\n" for field, value in headers.items())
    return f"{VERSION}\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class _File:
    """One file of a shard, under a temporary name until it is full."""

    def __init__(self, folder: str, name: str) -> None:
        self.store, self.folder = _filesystem(folder)
        self.name, self.temporary = name, f"{self.folder}/tmp-{uuid.uuid4().hex}"
        self.stream = self.store.open_output_stream(self.temporary, compression=None)
        self.digest, self.size, self.records, self.keys = hashlib.sha256(), 0, 0, []

    def add(self, key: int | None, record: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = packer.compress(record) + packer.flush()
        self.stream.write(data)
        self.digest.update(data)
        self.size += len(data)
        self.keys = [self.keys[0] if self.keys else key, key]
        self.records += 1

    def commit(self) -> tuple:
        """Give the file its name; another attempt may have left the same file there."""
        self.stream.close()
        self.store.move(self.temporary, f"{self.folder}/{self.name}")
        return self.name, self.records, *self.keys, self.size, self.digest.hexdigest()


def _first_copies(payloads: DataFrame, least_bytes: int, scratch: Scratch) -> DataFrame:
    """``(key, digest, refers_to)`` for each payload that a record with a smaller key has too; nulls
    are larger than any key.

    Groups with more than a hundred-thousandth of all records, of which there are at most 100,000,
    are looked up from a broadcast table, so no payload's records meet in one task.
    """
    groups = payloads.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("*").alias("copies"))
    groups = scratch.save(groups.where("copies > 1"), "copies")
    large = F.col("copies") > 1000 + payloads.count() // 100_000
    hot, rest = F.broadcast(groups.where(large)), groups.where(~large)
    found = payloads.join(hot, "digest").unionByName(payloads.join(hot, "digest", "left_anti").join(rest, "digest"))
    later = F.col("key").isNull() | (F.col("key") > F.col("refers_to"))
    return found.where(later & F.col("refers_to").isNotNull()).select("key", "digest", "refers_to").distinct()


def write_archive(records: DataFrame, folder: str, date: str, least_bytes: int = 0, shard_bytes: int = 64 << 20, file_bytes: int = 32 << 20) -> DataFrame:
    """Write ``records(key, url, payload)`` into the new ``folder`` and return the manifest.

    ``key`` is a long and ``payload`` a text, written as an HTML response in UTF-8.  Of records with
    equal payloads of at least ``least_bytes`` bytes, those with the smallest key hold it; the others
    are revisits that refer to that key.  A shard has about ``shard_bytes`` of payload, and a new file
    begins when one has ``file_bytes`` after compression.

    A null payload is an empty one.  A null key is kept; such records come first and refer to others
    but are never referred to.  Repeated keys are written as often as they occur.  Other columns are
    ignored, and an empty table gives an archive without files.
    """
    scratch = Scratch(records.sparkSession, "archive")
    payload = F.encode(F.coalesce("payload", F.lit("")), "UTF-8")
    digested = records.select(F.col("key").cast("long").alias("key"), "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    payloads = scratch.save(digested.select("key", "digest", F.length("payload").cast("long").alias("size")), "payloads")
    copies = _first_copies(payloads, least_bytes, scratch)

    summed = running_sums(payloads, [], [F.col("key").asc_nulls_first(), F.col("digest")], {"bytes": F.col("size")})
    begins = summed.groupBy(F.floor((F.col("cum_bytes") - F.col("size")) / shard_bytes).alias("shard")).agg(F.min("key").alias("key"))
    bounds = np.array(sorted(r["key"] for r in begins.collect() if r["key"] is not None)[1:], np.int64)

    @F.pandas_udf("long")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right"))

    sorted_in = digested.unionByName(copies, allowMissingColumns=True)
    shard = F.when(F.col("key").isNull(), 0).otherwise(shard_of(F.coalesce("key", F.lit(0))))
    sorted_in = sorted_in.withColumn("shard", shard).repartitionByRange(len(bounds) + 1, "shard").sortWithinPartitions("shard", "key", F.desc_nulls_last("refers_to"), "digest", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, shard_now, number, done = None, None, 0, []
        key_now, known = None, {}
        for batch in batches:
            for shard, key, url, data, digest, refers_to in zip(*(batch.column(c).to_pylist() for c in ("shard", "key", "url", "payload", "digest", "refers_to"))):
                if key != key_now:
                    key_now, known = key, {}
                if refers_to is not None:
                    known[digest] = refers_to
                    continue
                if file and (shard != shard_now or file.size >= file_bytes):
                    done.append(file.commit())
                    file = None
                number = 0 if shard != shard_now else number
                if file is None:
                    file, shard_now, number = _File(folder, f"{shard:07d}-{number:04d}.warc.gz"), shard, number + 1
                file.add(key, warc_record(key, url, data, known.get(digest), date))
        if file:
            done.append(file.commit())
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "records", "first_key", "last_key", "bytes", "sha256"), row)) for row in done])

    store, path = _filesystem(folder)
    store.create_dir(path)
    sorted_in.select("shard", "key", "url", "payload", "digest", "refers_to").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return records.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def records_in(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """``(WARC headers, HTTP headers, payload)`` of each record, one at a time."""

    def fields(source: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in source.decode().split("\r\n")[1:] if line)

    while first := stream.readline():
        lines = [first]
        while (line := stream.readline()) != b"\r\n":
            if not line:
                raise ValueError("the archive ends within a record")
            lines.append(line)
        headers = fields(b"".join(lines))
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or f"sha1:{payload_digest(block)}" != headers["WARC-Block-Digest"]:
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        http, _, payload = block.partition(b"\r\n\r\n")
        yield headers, fields(http), payload


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """``(key, url, record_type, refers_to, payload_bytes, payload_digest, payload)`` of each record of
    the files in the manifest.  Size and digest are those of the full payload, also for revisits, whose
    ``payload`` is null.  A damaged or incomplete file is an error."""
    schema = "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string" + ", payload string" * with_payload
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    names = [part.split()[0] for part in schema.split(", ")]

    def key_in(name: str | None) -> int | None:
        return int(name.strip("<>")[len(RECORD):]) if name and name != f"<{RECORD}>" else None

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _filesystem(folder)
        for batch in batches:
            for name, expected in zip(batch.column("file").to_pylist(), batch.column("records").to_pylist()):
                rows, size, count = [], 0, 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, http, payload in records_in(stream):
                        kept = headers["WARC-Type"] == "response"
                        rows.append((key_in(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"], key_in(headers.get("WARC-Refers-To")),
                                     int(http["Content-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha1:"), *([payload.decode() if kept else None] * with_payload)))
                        size, count = size + len(payload) * with_payload, count + 1
                        if size > 1 << 24 or len(rows) >= 10_000:
                            yield as_batch(rows)
                            rows, size = [], 0
                if count != expected:
                    raise ValueError(f"{name} has {count} records, the manifest says {expected}")
                if rows:
                    yield as_batch(rows)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file", "records")
    return files.repartition(max(1, files.count())).mapInArrow(read, schema)
