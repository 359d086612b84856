"""Web archives as a Spark data source.

``df.write.format("warc")`` writes one WARC 1.1 record per row, and
``spark.read.format("warc")`` reads archives back.  Reading plans one partition per
archive file, checks filters on headers before it touches a payload, and passes over the
payloads of records that are not wanted.  Archives of other tools, ``.warc`` or ``.warc.gz``,
are read as well.  Paths may be of any file system that
``pyarrow.fs`` reaches (local, S3, GCS, HDFS).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, WriterCommitMessage)

from recallgrid.llm.links import BROADCAST_KEYS
from recallgrid.session import checkpoint_root, scratch_path

#: Payloads under so many bytes are always stored: a reference would save nothing.
LEAST_REVISIT = 100
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
           "payload_bytes": "X-Payload-Length"}
SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
          "payload_bytes long, payload binary")
BATCH_BYTES = 4 << 20
#: Names the headers of a record whose values are percent-encoded, as they would break their line.
ENCODED = "X-Percent-Encoded"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _with_slashes(path: str) -> str:
    return path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path


def record(row: dict) -> bytes:
    """One WARC record.  Null values have no header; a revisit has no payload."""
    payload = row["payload"] or b""
    lines = ["WARC/1.1", "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/octet-stream"]
    for column, header in HEADERS.items():
        if row[column] is not None:
            value = str(row[column])
            if value != value.strip() or "\r" in value or "\n" in value:
                value = quote(value)
                lines.append(f"{ENCODED}: {header}")
            lines.append(f"{header}: {value}")
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str | None


def parsed_head(head: bytes) -> tuple[dict, int]:
    """The columns that a record's headers give, and the length of its payload.

    Header names may be in any case, and other headers are passed over.
    """
    values: dict = dict.fromkeys([*HEADERS, "payload"])
    columns = {header.lower(): column for column, header in HEADERS.items()}
    length, encoded = 0, set()
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.decode(errors="replace").partition(":")
        name, value = name.strip().lower(), value.strip()
        if name in columns:
            values[columns[name]] = unquote(value) if name in encoded else value
        elif name == "content-length":
            length = int(value)
        elif name == ENCODED.lower():
            encoded.add(value.lower())
    values["payload_bytes"] = int(values["payload_bytes"]) if values["payload_bytes"] else None
    return values, length


class ArchiveBytes:
    """An archive read from front to back; what isn't wanted is passed over, and not even
    read if the file isn't compressed."""

    def __init__(self, system: fs.FileSystem, path: str):
        self.path, self.ahead = path, b""
        self.packed = path.endswith(".gz")
        self.file = system.open_input_stream(path, compression="gzip") if self.packed else system.open_input_file(path)
        self.size = None if self.packed else self.file.size()

    def __enter__(self) -> ArchiveBytes:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def _cut_off(self) -> ValueError:
        return ValueError(f"{self.path}: the last record is cut off")

    def head(self) -> bytes | None:
        """The next record's headers; None at the end."""
        while True:
            self.ahead = self.ahead.lstrip(b"\r\n")
            end = self.ahead.find(b"\r\n\r\n")
            if end >= 0:
                head, self.ahead = self.ahead[:end], self.ahead[end + 4:]
                return head
            more = self.file.read(1 << 16)
            if not more:
                if self.ahead:
                    raise self._cut_off()
                return None
            self.ahead += more

    def take(self, length: int) -> bytes:
        parts, missing = [self.ahead], length - len(self.ahead)
        while missing > 0:
            parts.append(self.file.read(missing))
            if not parts[-1]:
                raise self._cut_off()
            missing -= len(parts[-1])
        self.ahead = b"".join(parts)
        taken, self.ahead = self.ahead[:length], self.ahead[length:]
        return taken

    def skip(self, length: int) -> None:
        missing = length - len(self.ahead)
        self.ahead = self.ahead[length:]
        if missing > 0 and not self.packed:
            if self.file.tell() + missing > self.size:
                raise self._cut_off()
            self.file.seek(self.file.tell() + missing)
            return
        while missing > 0:
            passed = len(self.file.read(min(missing, 1 << 20)))
            if not passed:
                raise self._cut_off()
            missing -= passed


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = _with_slashes(options["path"])
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality, IN and not-null filters on header columns; Spark applies the others."""
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            text = column in HEADERS and column != "payload_bytes"
            if text and isinstance(f, EqualTo):
                self.wanted[column] = self.wanted.get(column, {f.value}) & {f.value}
            elif text and isinstance(f, In):
                self.wanted[column] = self.wanted.get(column, set(f.value)) & set(f.value)
            elif not (column == "record_type" and isinstance(f, IsNotNull)):  # every record has a type
                yield f

    def partitions(self) -> list[ArchiveFile]:
        system, root = _located(self.path)
        found = system.get_file_info(fs.FileSelector(root, recursive=False))
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path) if f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in HEADERS]
                           + [("payload", pa.binary())])
        if not partition or not partition.path:
            return
        system, _ = _located(self.path)
        rows, held = [], 0
        with ArchiveBytes(system, partition.path) as archive:
            while (head := archive.head()) is not None:
                values, length = parsed_head(head)
                if all(values[c] in allowed for c, allowed in self.wanted.items()):
                    if self.with_payload and values["record_type"] != "revisit":
                        values["payload"] = archive.take(length)
                        held, length = held + length, 0
                    rows.append(values)
                archive.skip(length)
                if held > BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """Every task writes a file of its own, which takes its final name when the job commits;
    the files of failed and repeated attempts are never read."""

    def __init__(self, options: dict):
        self.path = _with_slashes(options["path"])

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, root = _located(self.path)
        name, file = f"{uuid.uuid4().hex}.warc", None
        for batch in batches:
            if file is None:
                system.create_dir(root)
                file = system.open_output_stream(f"{root}/{name}.part")
            for row in batch.to_pylist():
                file.write(record(row))
        if file is None:
            return Written(None)
        file.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = _located(self.path)
        system.create_dir(root)
        for message in messages:
            if message and message.name:
                system.move(f"{root}/{message.name}.part", f"{root}/{message.name}")

    def abort(self, messages: list[Written | None]) -> None:
        system, root = _located(self.path)
        for message in messages:
            if message and message.name:
                system.delete_file(f"{root}/{message.name}.part")


class WarcSource(DataSource):
    """Options: path; payload=false reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options)


def use_warc(spark: SparkSession) -> None:
    """Make the format known to a session, with filters pushed down to it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html") -> None:
    """Write pages as WARC records: the payload is the html in UTF-8 (null: empty).

    Of records with equal payloads of at least LEAST_REVISIT bytes, the one with the smallest
    id is a response, and the others revisit it; smaller ones are all responses.  Repeated rows
    are records of their own, all of the same type; a null id counts as the largest.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    use_warc(spark)
    body = F.encode(F.coalesce(html_column, F.lit("")), "UTF-8")
    records = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("target_uri"),
                           body.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256)) \
        .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    # Only payloads that repeat are looked up, in a table that holds each once.
    repeated = records.where(F.col("payload_bytes") >= LEAST_REVISIT).groupBy("payload_digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint()
    revisits = F.col("first").isNotNull() & (F.col("id").isNull() | (F.col("id") != F.col("first")))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    # A short list goes to every task, so that payloads stay in place.
    short = repeated.count() <= BROADCAST_KEYS
    records.join(F.broadcast(repeated) if short else repeated, "payload_digest", "left").select(
        urn("id").alias("record_id"), F.when(revisits, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"),
        F.when(revisits, urn("first")).alias("refers_to"), "payload_bytes",
        F.when(~revisits, F.col("payload")).alias("payload")).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in a folder."""
    use_warc(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive pages in a new folder of the session's shared storage and read them back."""
    path = scratch_path(pages.sparkSession, "archives")
    archive_pages(pages, path)
    return read_archives(pages.sparkSession, path)
