"""WARC archives of captured pages, with a two-level index for lookups by URL.

Captures are laid out in order of their reversed-host key, so that a site lies together. The index
repeats that order: compressed blocks of entries, and a sparse directory with the first key of each
block. A lookup searches the directory, opens one block, and reads single byte ranges of archives.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import run_dir

LEAST_SHARED_BYTES = 100
BLOCK_ENTRIES = 1000
ARCHIVE_BYTES = 1 << 30
BROADCAST_DIGESTS = 200_000

INDEX_SCHEMA = "first_key string, last_key string, entries binary"
CAPTURE_SCHEMA = "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, payload binary"


def host_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top domain down, then port, path and query.

    The scheme, a leading ``www.``, the fragment and the host's letter case don't matter. A null
    URL has an empty key.
    """
    rest = (url or "").split("#", 1)[0]
    rest = rest.split("://", 1)[-1]
    host, slash, path = rest.partition("/")
    host, _, port = host.rpartition("@")[2].lower().partition(":")
    labels = host.removeprefix("www.").split(".")
    return ",".join(reversed(labels)) + (f":{port}" if port not in ("", "80", "443") else "") + ")" + (slash or "/") + path


def _open(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(location) if "://" in location or location.startswith("file:") else (fs.LocalFileSystem(), location)


def _record(page: dict) -> bytes:
    """One WARC record as a gzip member of its own. A revisit has no payload; headers tell of it."""
    revisit = page["first_id"] is not None
    payload = b"" if revisit else page["payload"]
    name = lambda i: f"<urn:page:{i}>"
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page["page_id"]),
        "WARC-Target-URI": (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Payload-Length": len(page["payload"]),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if revisit:
        head |= {"WARC-Refers-To": name(page["first_id"]), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    pack = zlib.compressobj(1, wbits=31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + payload + b"\r\n\r\n") + pack.flush()


def parse_record(member: bytes) -> dict:
    """Headers and payload of a compressed record; checks the payload against its digest."""
    head, _, body = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: None if fields[name] == "<urn:page:None>" else int(fields[name][10:-1])
    payload = body[: int(fields["Content-Length"])]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "payload_digest": digest, "payload_bytes": len(payload) if response else int(fields["Payload-Length"]),
        "refers_to": None if response else number("WARC-Refers-To"), "payload": payload if response else None,
    }


def _with_first(pages: DataFrame) -> DataFrame:
    """Add ``first_id``: the smallest id with the same long payload, null for pages of that id."""
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    own = own.withColumn("digest", F.sha2("payload", 256))
    shared = (
        own.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 AND first_id IS NOT NULL").select("digest", "first_id").checkpoint()
    )
    if shared.count() <= BROADCAST_DIGESTS:
        shared = F.broadcast(shared)
    own = own.join(shared, "digest", "left")
    return own.withColumn("first_id", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))


def write_archives(pages: DataFrame, location: str) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and index them.

    A null html is an empty payload. Of equal payloads of at least ``LEAST_SHARED_BYTES`` the one
    with the smallest id is kept, the others refer to it; repeated rows of that page are all kept. Archives go to ``location``, which every
    executor must reach; a task that is run again writes new files, and the index, stored last under
    ``location/index``, names only those of the tasks that succeeded. Returns the index.
    """
    key = F.udf(host_key, "string")
    keyed = _with_first(pages).withColumn("key", key("url"))
    ordered = keyed.repartitionByRange("key", "page_id", "digest").sortWithinPartitions("key", "page_id", "digest")
    # a marker file makes the folder, so that tasks only add to it
    pages.sparkSession.range(1).write.mode("append").parquet(f"{location}/made")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _open(location)
        entries: list[tuple] = []
        out, name, at = None, "", 0

        def block() -> pa.RecordBatch:
            lines = "\n".join(json.dumps(e) for e in entries)
            row = {"first_key": [entries[0][0]], "last_key": [entries[-1][0]], "entries": [zlib.compress(lines.encode())]}
            entries.clear()
            return pa.record_batch(row)

        for batch in batches:
            for page in batch.to_pylist():
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{folder}/{name}", compression=None)
                record = _record(page)
                out.write(record)
                entries.append((page["key"], name, at, len(record)))
                at += len(record)
                if len(entries) == BLOCK_ENTRIES:
                    yield block()
        if out is not None:
            out.close()
        if entries:
            yield block()

    columns = ordered.select("page_id", "url", "payload", "digest", "first_id", "key")
    columns.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{location}/index")
    return pages.sparkSession.read.parquet(f"{location}/index")


def read_captures(blocks: DataFrame, location: str, keys: list[str] | None = None) -> DataFrame:
    """Read the captures that index blocks list, by byte range; only those with ``keys`` if given."""
    wanted = None if keys is None else sorted(set(keys))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = _open(location)
        for batch in batches:
            for packed in batch["entries"]:
                found, archive, opened = [], None, ""
                entries = [json.loads(line) for line in zlib.decompress(packed).decode().split("\n")]
                if wanted is not None:
                    own = [e[0] for e in entries]
                    entries = [e for k in wanted for e in entries[bisect.bisect_left(own, k) : bisect.bisect_right(own, k)]]
                for _, name, at, size in entries:
                    if name != opened:
                        archive, opened = system.open_input_file(f"{folder}/{name}"), name
                    found.append(parse_record(archive.read_at(size, at)))
                if found:
                    rows = pd.DataFrame(found)
                    yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    return blocks.select("entries").mapInPandas(read, CAPTURE_SCHEMA)


def find_captures(spark: SparkSession, location: str, urls: list[str]) -> DataFrame:
    """All captures of the given URLs. Only blocks whose range of keys holds one of them are opened.

    The directory, the blocks' first and last keys, has one entry for ``BLOCK_ENTRIES`` captures
    and is searched where it is stored.
    """
    keys = sorted({host_key(u) for u in urls})
    index = spark.read.parquet(f"{location}/index")
    if not keys:
        return read_captures(index.limit(0), location)

    holds = F.udf(lambda first, last: bisect.bisect_left(keys, first) < bisect.bisect_right(keys, last), "boolean")
    directory = index.select("first_key", "last_key").where(holds("first_key", "last_key"))
    return read_captures(index.join(directory.distinct(), ["first_key", "last_key"], "semi"), location, keys)


def archive_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Archive all pages, read the archives back through their index, and report each record."""
    location = run_dir(spark, "archives")
    index = write_archives(spark.read.parquet(f"{raw_dir}/pages.parquet"), location)
    return read_captures(index, location).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
