"""Read, format and write WARC (ISO 28500) records, represented as a binary column."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    substring,
    to_json,
)

from tillmark.llm.batches import map_batches

CRLF = "\r\n"
RECORD_END = 2 * CRLF
GZIP_MAGIC = b"\x1f\x8b"

_BATCH_BYTES = 8 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")


class Message:
    """A WARC record or HTTP response, parsed into a start line, header fields and a body."""

    def __init__(self, raw: bytes):
        header, self.body = (*_BLANK_LINE.split(raw, maxsplit=1), b"")[:2]
        self.first_line, *lines = (
            _FOLDED_LINE.sub(" ", header.decode(errors="replace"))
            .replace(CRLF, "\n")
            .split("\n")
        )
        self.fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        self._values = {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of a header field. ``name`` must be lowercase."""
        return self._values.get(name, default)

    @property
    def content_length(self) -> int | None:
        length = self.get("content-length", "")
        return int(length) if length.isdecimal() and len(length) < 19 else None


def record_id(*key_columns: Column) -> Column:
    """Derive a deterministic record id from ``key_columns``, so that task retries produce the same ids."""
    key_hash = sha2(
        to_json(array(*(column.cast("string") for column in key_columns))), 256
    )
    return regexp_replace(
        key_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def digest(content: Column) -> Column:
    """A labelled digest, for a ``WARC-Block-Digest`` or ``WARC-Payload-Digest``."""
    return concat(lit("sha256:"), sha2(content, 256))


def format_record(fields: dict[str, Column], block: Column) -> Column:
    """A record with these fields and its ``Content-Length``. Null fields are left out; line breaks become spaces."""
    fields = fields | {"Content-Length": octet_length(block).cast("string")}
    lines = (
        concat(lit(f"{name}: "), _replace_line_breaks(value))
        for name, value in fields.items()
    )
    header = concat_ws(CRLF, lit("WARC/1.1"), *lines)
    return concat(
        *(
            part.cast("binary")
            for part in (header, lit(RECORD_END), block, lit(RECORD_END))
        )
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record: ``file``, uncompressed ``offset`` and ``record``.

    A task loads a file's raw bytes, which Spark limits to 2 GB, and decompresses them as a stream. A truncated or
    non-WARC file fails the job, since the next record boundary can't be determined.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(
        files_df, _parse_files, "file string, offset bigint, record binary"
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory, one file per task. Null records are skipped."""
    without_terminator = substring(
        "record", 1, octet_length("record") - len(RECORD_END)
    )
    lines_df = records.filter(isnotnull("record")).select(
        without_terminator.cast("string")
    )
    lines_df.write.text(path, compression=compression, lineSep=RECORD_END)


def _replace_line_breaks(value: Column) -> Column:
    return replace(replace(value, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            raw = content.as_buffer()
            stream = io.BufferedReader(pa.BufferReader(raw))
            for offset, record in _iter_records(
                path, gzip.open(stream) if raw[:2] == GZIP_MAGIC else stream
            ):
                rows.append({"file": path, "offset": offset, "record": record})
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_records(path: str, stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    for line in filter(bytes.strip, stream):
        offset, lines = stream.tell() - len(line), [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length = Message(header).content_length
        if (
            not line.startswith(b"WARC/")
            or length is None
            or len(block := stream.read(length)) < length
        ):
            raise ValueError(f"{path} has no whole WARC record at byte {offset}")
        yield offset, header + block + RECORD_END.encode()
