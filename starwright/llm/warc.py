"""The ``warc`` format: a Python data source that reads and writes web archives (ISO 28500).

The reader packs files into partitions by size. It parses a record's headers first and evaluates
pushed-down filters on them, skipping the content block of any record that does not match. All
blocks are skipped if the schema has no ``payload``, as with the option ``payloads=false``. Archives
may be uncompressed or gzipped. Skipping is a seek in uncompressed archives and in those whose gzip
members store their length, as the writer's do.
"""

from __future__ import annotations

import gzip
import io
import operator
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Headers exposed as top-level columns. All other headers go in the ``headers`` map column.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_HEADER_TO_COLUMN = {
    header.lower(): column for column, header in HEADER_COLUMNS.items()
}
_FILTER_OPERATORS: dict[type, Callable] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
# A gzip header whose extra field "sl" holds the member's compressed and uncompressed sizes.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_GZIP_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + 8
_BATCH_BYTES = 4 * 2**20
_DEFAULT_BYTES = 128 * 2**20


def _is_pushable(test: datasource.Filter) -> bool:
    if isinstance(test, datasource.Not):
        return _is_pushable(test.child)
    is_supported = type(test) in (
        *_FILTER_OPERATORS,
        datasource.IsNull,
        datasource.IsNotNull,
    )
    return is_supported and ".".join(test.attribute) in (
        *HEADER_COLUMNS,
        "content_length",
        "file",
    )


def _evaluate_filter(test: datasource.Filter, record: dict) -> bool | None:
    """Evaluate a filter using SQL's three-valued logic."""
    if isinstance(test, datasource.Not):
        child_result = _evaluate_filter(test.child, record)
        return None if child_result is None else not child_result
    value = record.get(test.attribute[0])
    if isinstance(test, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(test, datasource.IsNull)
    return None if value is None else _FILTER_OPERATORS[type(test)](value, test.value)


def _read_headers(stream: BinaryIO) -> dict | None:
    """Parse the next record's headers, leaving ``stream`` at its block. Return None at EOF."""
    while (line := stream.readline()).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected a record, found {line[:40]!r}")
    fields: list[list[str]] = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1][1] += " " + line.strip(" \t")
        else:
            fields.append([part.strip(" \t") for part in line.partition(":")[::2]])
    record: dict = {"headers": {}}
    for name, value in fields:
        if name.lower() in _HEADER_TO_COLUMN:
            record[_HEADER_TO_COLUMN[name.lower()]] = value
        elif name.lower() == "content-length":
            record["content_length"] = int(value)
        else:
            record["headers"][name] = value
    if record.get("content_length", -1) < 0:
        raise ValueError("a record has no valid Content-Length")
    return record


def _read_block(stream: BinaryIO, record: dict) -> dict:
    """Read the content block, splitting an HTTP message into ``http_headers`` and ``payload``."""
    block = stream.read(record["content_length"])
    if len(block) < record["content_length"]:
        raise EOFError("the last record is cut off")
    if not record.get("content_type", "").startswith("application/http"):
        return {"payload": block}
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    return {"http_headers": http_headers.decode("latin-1"), "payload": payload}


def _iter_records(file: BinaryIO) -> Iterator[tuple[dict, BinaryIO]]:
    """Yield each record's headers and a stream positioned at its block, which may go unread."""
    offset = 0
    while (header := file.read(_GZIP_HEADER_BYTES)).startswith(_GZIP_HEADER_PREFIX):
        file.seek(offset)
        member = gzip.GzipFile(fileobj=file, mode="rb")
        yield _read_headers(member), member
        offset = file.seek(
            offset + struct.unpack_from("<I", header, len(_GZIP_HEADER_PREFIX))[0]
        )
    file.seek(offset)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if header.startswith(b"\x1f\x8b")
        else file
    )
    while record := _read_headers(stream):
        block_end = stream.tell() + record["content_length"]
        yield record, stream
        stream.seek(block_end)
    if file.tell() > file.seek(0, io.SEEK_END):
        raise EOFError("the last record is cut off")


def _serialize_record(record: dict) -> bytes:
    block = record.get("payload") or b""
    if record.get("http_headers") is not None:
        block = record["http_headers"].encode("latin-1") + b"\r\n\r\n" + block
    fields = [(header, record.get(column)) for column, header in HEADER_COLUMNS.items()]
    fields += [*(record.get("headers") or ()), ("Content-Length", len(block))]
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    headers = "".join(
        line.replace("\r", "%0D").replace("\n", "%0A") + "\r\n" for line in lines
    )
    return b"".join([headers.encode(), b"\r\n", block, b"\r\n\r\n"])


def _build_gzip_member(plain: bytes) -> bytes:
    body = zlib.compress(plain, 3, wbits=-15) + struct.pack(
        "<II", zlib.crc32(plain), len(plain)
    )
    member_size = _GZIP_HEADER_BYTES + len(body)
    return _GZIP_HEADER_PREFIX + struct.pack("<II", member_size, len(plain)) + body


class WarcReader(datasource.DataSourceReader):
    """Reads one archive, or all ``*.warc`` and ``*.warc.gz`` files under a directory.

    Whole files are packed into partitions of up to ``partition_bytes``, or less if needed to reach
    ``min_partitions``. A corrupt archive fails the read with an error that includes its path.
    """

    def __init__(self, options: dict, schema: StructType):
        self.location = options["path"]
        self.schema = to_arrow_schema(schema)
        self.partition_bytes = int(options.get("partition_bytes", _DEFAULT_BYTES))
        self.min_partitions = int(options.get("min_partitions", 8))
        self.tests: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.tests = list(filter(_is_pushable, filters))
        return [predicate for predicate in filters if not _is_pushable(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        fs, path = FileSystem.from_uri(self.location)
        files = [fs.get_file_info(path)]
        if files[0].type != FileType.File:
            entries = fs.get_file_info(FileSelector(path, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        limit = min(
            self.partition_bytes, sum(file.size for file in files) / self.min_partitions
        )
        groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if groups[-1] and group_bytes + file.size > limit:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(paths) for paths in groups]

    def _wanted(self, path: str) -> Iterator[dict]:
        needs_block = not {"payload", "http_headers"}.isdisjoint(self.schema.names)
        fs, _ = FileSystem.from_uri(self.location)
        with io.BufferedReader(fs.open_input_file(path), 2**20) as file:
            try:
                for record, stream in _iter_records(file):
                    record["file"] = path
                    if all(
                        _evaluate_filter(predicate, record) for predicate in self.tests
                    ):
                        yield (
                            record | _read_block(stream, record)
                            if needs_block
                            else record
                        )
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in chain.from_iterable(map(self._wanted, partition.value)):
            buffer.append(record)
            buffer_bytes += 1024 + len(record.get("payload", b""))
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, self.schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, self.schema)


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Appends rows with any of the reader's columns to a directory, rolling at ``file_bytes``.

    ``compression`` is ``gzip`` or ``none``. Tasks write uniquely named temporary files, which
    readers ignore, and only files from successful attempts are renamed on commit. Line breaks in
    header values are percent-encoded.
    """

    def __init__(self, options: dict):
        self.location = options["path"]
        self.file_bytes = int(options.get("file_bytes", _DEFAULT_BYTES))
        self.suffix = {"gzip": ".warc.gz", "none": ".warc"}[
            options.get("compression", "gzip")
        ]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, output_dir = FileSystem.from_uri(self.location)
        slices = (
            batch.slice(i, 256) for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (
            _serialize_record(row) for rows in slices for row in rows.to_pylist()
        )
        encoded = (
            map(_build_gzip_member, records) if self.suffix.endswith(".gz") else records
        )
        paths = []
        for first_record in encoded:
            fs.create_dir(output_dir)
            paths.append(f"{output_dir}/{uuid.uuid4().hex}.draft")
            with fs.open_output_stream(paths[-1], buffer_size=2**20) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(encoded, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, output_dir = FileSystem.from_uri(self.location)
        fs.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            fs.move(path, path.removesuffix(".draft") + self.suffix)


class WarcSource(datasource.DataSource):
    """WARC data source. Accepts absolute paths or URIs of any file system PyArrow supports."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [f"{column} string" for column in HEADER_COLUMNS]
        columns += [
            "content_length bigint",
            "headers map<string, string>",
            "file string",
        ]
        if self.options.get("payloads", "true").lower() == "true":
            columns += ["http_headers string", "payload binary"]
        return ", ".join(columns)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or name a new folder"
            )
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable the filter pushdown it requires."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read WARC archives. Requires ``register_warc``; call once per scan within a query.

    Spark 4.1 retains the filters last pushed down to a Python source and applies them to any later
    query that pushes none. The always-true filter added here resets that state for each query.
    Reusing one scan twice within a single query would still share filters between the two uses.
    """
    return (
        spark.read.format("warc")
        .options(**options)
        .load(path)
        .where("content_length >= 0")
    )
