"""Web archives: writing pages as WARC records, normalising whole-file gzip archives, reading by offset.

A plain crawler output is often one gzip stream over a whole file, which can only be read
from its start. The normaliser inflates such a stream once, writes every record as a gzip
member of its own and keeps a sidecar index of offsets, so that any record can be read alone.

Archives are written below the shared work folder through Arrow's file systems (local or
mounted disks, HDFS, object stores). File names hold the task attempt, and only the files of
attempts that succeeded are listed in the tables that these functions return.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import file_system_of, read_table, work_path

#: Uncompressed size from which a task begins another archive, as one archive is one later task.
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
GZIP = 31  # zlib's window bits for a gzip member
LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "archive string, records long"


def record(page: object, url: str | None, payload: bytes, digest: str, first: object, date: str) -> bytes:
    """A response record, or a revisit record that refers to the page with the same payload."""
    revisit = page != first
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\s\x00-\x1f]', '', url or '')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {REVISIT_PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line (version or status) is left out."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def write_archives(pages: DataFrame, root: str, date: str) -> DataFrame:
    """Write pages (page, url, html, digest as hex, first) as archives of one gzip stream each.

    Returns ``archive`` and ``records`` for each file.
    """

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, done, out = TaskContext.get(), [], None
        system, folder = file_system_of(root)
        system.create_dir(folder, recursive=True)

        def close() -> None:
            out.write(deflate.flush())
            out.close()
            done.append((f"{root}/{name}", records))

        for part in parts:
            for page, url, html, digest, first in part.itertuples(index=False):
                if out is None:
                    name = f"crawl-{task.partitionId()}-{task.taskAttemptId()}-{len(done)}.warc.gz"
                    out, deflate, records, size = system.open_output_stream(f"{folder}/{name}", compression=None), zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP), 0, 0
                payload = html.encode("utf-8", "replace") if isinstance(html, str) else b""
                data = record(page, url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), first, date)
                out.write(deflate.compress(data))
                records, size = records + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    close()
                    out = None
        if out is not None:
            close()
        yield pd.DataFrame(done, columns=["archive", "records"])

    return pages.select(F.col("page").cast("string"), "url", "html", "digest", F.col("first").cast("string")).mapInPandas(write, FILES)


class Stream:
    """Inflates gzip data, one member or many, while it is read."""

    def __init__(self, source):
        self.source, self.inflate, self.ready, self.raw = source, zlib.decompressobj(GZIP), bytearray(), b""

    def more(self) -> bool:
        if self.inflate.eof:
            self.raw, self.inflate = self.inflate.unused_data or self.raw, zlib.decompressobj(GZIP)
        self.raw = self.raw or self.source.read(CHUNK)
        if not self.raw:
            return False
        self.ready += self.inflate.decompress(self.raw, CHUNK)
        self.raw = self.inflate.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to and with a mark; None at the end of the data."""
        seen = 0
        while (at := self.ready.find(mark, seen)) < 0:
            seen = max(0, len(self.ready) - len(mark))
            if not self.more():
                if self.ready.strip():
                    raise ValueError("the archive ends within a record")
                return None
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self.more():
                raise ValueError("the archive ends within a record")
        found = bytes(self.ready[:size])
        del self.ready[:size]
        return found


def records_of(source) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record of a gzip archive."""
    stream = Stream(source)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        size = int(fields(head)["content-length"])
        yield head, stream.take(size + 4)[:-4]


def normalise_archives(archives: DataFrame, root: str) -> DataFrame:
    """Rewrite archives so that every record is a gzip member, with an index of offsets beside each.

    The index has a JSON line per record: offset, length, type and record id. Returns
    ``archive`` and ``records`` for each new file; the index is its name with ``.index``.
    """

    def rewrite(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        attempt = TaskContext.get().taskAttemptId()
        system, folder = file_system_of(root)
        system.create_dir(folder, recursive=True)
        for part in parts:
            for old in part["archive"]:
                name = f"{old.rpartition('/')[2].removesuffix('.warc.gz')}-{attempt}.warc.gz"
                source_system, path = file_system_of(old)
                offset, lines = 0, []
                with source_system.open_input_stream(path, compression=None) as source, system.open_output_stream(f"{folder}/{name}", compression=None) as out:
                    for head, block in records_of(source):
                        deflate = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                        member = deflate.compress(head + block + b"\r\n\r\n") + deflate.flush()
                        out.write(member)
                        about = fields(head)
                        lines.append(json.dumps({"offset": offset, "length": len(member), "type": about["warc-type"], "id": about["warc-record-id"]}))
                        offset += len(member)
                with system.open_output_stream(f"{folder}/{name}.index") as out:
                    out.write("\n".join(lines).encode())
                yield pd.DataFrame({"archive": [f"{root}/{name}"], "records": [len(lines)]})

    return archives.select("archive").mapInPandas(rewrite, FILES)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of normalised archives by its offset, checking payloads against their digests."""

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        page = lambda urn: urn[len("<urn:page:") : -1] if urn else None
        for part in parts:
            for archive in part["archive"]:
                system, path = file_system_of(archive)
                with system.open_input_stream(f"{path}.index") as index:
                    places = [json.loads(line) for line in index.read().decode().splitlines()]
                rows = []
                with system.open_input_file(path) as source:
                    for place in places:
                        head, _, rest = zlib.decompress(source.read_at(place["length"], place["offset"]), GZIP).partition(b"\r\n\r\n")
                        about = fields(head)
                        http, _, payload = rest[: int(about["content-length"])].partition(b"\r\n\r\n")
                        digest = about["warc-payload-digest"].removeprefix("sha1:")
                        if about["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{archive}: the payload at {place['offset']} does not have its digest")
                        rows.append((page(about["warc-record-id"]), about["warc-target-uri"], int(fields(http)["content-length"]), digest, about["warc-type"], page(about.get("warc-refers-to"))))
                        if len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=names)
                            rows = []
                yield pd.DataFrame(rows, columns=names)

    return archives.select("archive").mapInPandas(read, "page string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def archive_pages(pages: DataFrame, key: str, url: str, html: str, date: str) -> DataFrame:
    """Archive web pages, normalise the archives and read them back, one row per page.

    Of pages with equal payloads the one with the largest key is the response and the others
    revisit it. A null html is an empty payload. Rows that repeat a key get a record each.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    narrow = rows.select("page", "digest").distinct()
    firsts = narrow.join(narrow.groupBy("digest").agg(F.max("page").alias("first")), "digest").select(F.col("page").alias("own"), F.col("digest").alias("same"), "first")
    known = rows.join(firsts, F.col("page").eqNullSafe(F.col("own")) & (F.col("digest") == F.col("same")))
    root = work_path(spark, "archives")

    def listed(files: DataFrame, name: str) -> DataFrame:
        """Write the list of files once: what it names then exists, whatever is computed again."""
        files.write.parquet(f"{root}/{name}.files")
        found = spark.read.parquet(f"{root}/{name}.files")
        return found.repartition(max(1, found.count()))

    crawled = listed(write_archives(known, f"{root}/crawled", date), "crawled")
    normal = listed(normalise_archives(crawled, f"{root}/normal"), "normal")
    found = read_archives(normal)
    kind = pages.schema[key].dataType
    return found.select(F.col("page").try_cast(kind).alias(key), "url", "payload_bytes", "payload_digest", "record_type", F.col("refers_to").try_cast(kind).alias("refers_to"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page and list the records as read back from the archives."""
    found = archive_pages(read_table(spark, data_dir, "pages"), "page_id", "url", "html", "2024-01-01T00:00:00Z")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
