"""WARC archives as a Spark data source, and writing pages to them.

Reading plans a partition for each archive file, then goes through its records
header first. Filters on the record type and on header fields are taken over from
Spark and decide from the header alone whether a record is skipped: its block is
passed over without being decoded. Payloads that the query does not ask for
(``payloads`` = ``false``) are passed over too.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from regdesk.session import work_folder

FIELDS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To", "date": "WARC-Date",
}
RECORD = ", ".join(f"{c} string" for c in FIELDS) + ", payload_bytes long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _header(file: Lines) -> dict[str, str] | None:
    """Header fields of the next record; None at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    lines = []
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        lines.append(line)
    return _fields(lines)


class ArchivePart(InputPartition):
    def __init__(self, path: str) -> None:
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.payloads = options["path"], options.get("payloads", "true").lower() != "false"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality with header fields; the rest is left to Spark."""
        for one in filters:
            name = one.attribute[0] if isinstance(one, EqualTo | In) else None
            if name in FIELDS:
                values = {one.value} if isinstance(one, EqualTo) else set(one.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield one

    def partitions(self) -> list[InputPartition]:
        system, path = _open(self.path)
        found = system.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchivePart(f.path) for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        if partition is None:  # Spark asks so when no archive was planned
            return
        system, _ = _open(self.path)
        with system.open_input_stream(partition.path, compression="detect", buffer_size=1 << 20) as raw:
            file = Lines(raw)
            while (header := _header(file)) is not None:
                size = int(header["content-length"])
                row = {column: header.get(name.lower()) for column, name in FIELDS.items()}
                if all(row[column] in values for column, values in self.wanted.items()):
                    yield (*row.values(), *self._block(file, header, size))
                else:
                    file.skip(size)

    def _block(self, file: Lines, header: dict[str, str], size: int) -> tuple[int, bytes | None]:
        """Length of the payload, of a revisit that of the page it repeats; and the payload itself."""
        if not header.get("content-type", "").startswith("application/http"):
            return size, file.read(size) if self.payloads else file.skip(size)
        lines, left = [], size
        while left and (line := file.readline()):
            left -= len(line)
            if line == b"\r\n":
                break
            lines.append(line)
        if header["warc-type"] == "revisit":
            return int(_fields(lines[1:]).get("content-length", left)), file.skip(left)
        # Counted, as web servers often name another length.
        return left, file.read(left) if self.payloads else file.skip(left)


class Lines:
    """A stream read by line or by length, through one buffer."""

    def __init__(self, stream: BinaryIO, size: int = 1 << 20) -> None:
        self.stream, self.size, self.data, self.at = stream, size, b"", 0

    def _more(self) -> bool:
        new = self.stream.read(self.size)
        self.data, self.at = self.data[self.at:] + new, 0
        return bool(new)

    def readline(self) -> bytes:
        while (end := self.data.find(b"\n", self.at)) < 0 and self._more():
            pass
        end = len(self.data) if end < 0 else end + 1
        line, self.at = self.data[self.at:end], end
        return line

    def read(self, size: int) -> bytes:
        parts = [self.data[self.at:self.at + size]]
        self.at += len(parts[0])
        if (left := size - len(parts[0])) > 0:
            parts.append(self.stream.read(left))
        return b"".join(parts)

    def skip(self, size: int) -> None:
        while size > 0:
            step = len(self.read(min(size, self.size)))
            if not step:
                raise ValueError("a WARC record ends before its length")
            size -= step


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: a row for each record (``RECORD``)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema: object) -> DataSourceReader:
        return WarcReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session and let it take over filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _record(page: dict, digest32: str) -> bytes:
    revisit = page["refers_to"] is not None
    body = b"" if revisit else page["payload"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(page["payload"])
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {page['record_id']}",
             f"WARC-Date: {page['date']}", f"WARC-Payload-Digest: sha1:{digest32}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(body)}"]
    if page["target_uri"] is not None:
        lines.append("WARC-Target-URI: " + "".join(page["target_uri"].split()))
    if revisit:
        lines += [f"WARC-Refers-To: {page['refers_to']}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + END + http + body + END


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> int:
    """Write a record per row of ``pages`` (page_id, url, payload binary) to gzipped archives in ``folder``.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one of
    smallest page_id is stored; the others become revisit records of it, a repeated row
    of that page too. Every record is a gzip member of its own, as readers that jump to a
    record expect. Returns the number of records. A retried task writes its archive under a name of its own;
    the caller reads those that the result names, so nothing comes twice.
    """
    marked = pages.withColumn("sha", F.sha1("payload"))
    first = marked.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("sha").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    name = lambda c, *copy: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), *copy, F.lit(">"))
    again = F.col("copy") > 1
    rows = marked.join(first, "sha", "left").withColumn(
        "copy", F.row_number().over(Window.partitionBy("sha", "page_id").orderBy("page_id"))).select(
        name("page_id", F.when(again, F.concat(F.lit(":"), "copy")).otherwise("")).alias("record_id"),
        F.col("url").alias("target_uri"), "payload",
        F.when((F.col("first") != F.col("page_id")) | again, F.when(F.col("first").isNotNull(), name("first"))).alias("refers_to"),
        F.lit(date).alias("date"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        count, target = 0, f"{path}/{uuid.uuid4().hex}"
        with system.open_output_stream(f"{target}.part", compression=None) as out:
            for batch in batches:
                for page in batch.to_pylist():
                    sha = base64.b32encode(hashlib.sha1(page["payload"]).digest()).decode()
                    out.write(gzip.compress(_record(page, sha), 6, mtime=0))
                    count += 1
        yield pa.RecordBatch.from_pydict({"file": [target], "records": [count]})

    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    done = rows.mapInArrow(write, "file string, records long").collect()
    for row in done:
        system.move(f"{row.file}.part", f"{row.file}.warc.gz")
    return sum(r.records for r in done)


def _base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32: each 20 bits, five hexadecimal digits, are four of its letters."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(payload), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_report(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives, read them back, and give one row per page.

    Length and digest of a stored page are those of the payload that was read; a revisit
    has only its header to go by.
    """
    spark: SparkSession = pages.sparkSession
    folder = work_folder(spark, "warc")
    write_archives(pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")), folder)
    register(spark)
    page = lambda c: F.regexp_extract(c, r"page:(-?\d+)", 1).try_cast("long")
    return (spark.read.format("warc").load(folder)
            .where(F.col("record_type").isin("response", "revisit"))
            .select(page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
                    F.coalesce(_base32_sha1(F.col("payload")), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
                    "record_type", page("refers_to").alias("refers_to"), "target_uri"))
