"""Derive a metadata record and a plain-text conversion record from each crawled WARC response.

Both reference the response through ``WARC-Refers-To``, and the conversion references its metadata record through
``WARC-Concurrent-To``. The metadata preserves all WARC and HTTP headers of the source in order, along with its digests
and their verification result. Records are converted within their partition, with no shuffle.
"""

import base64
import codecs
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from tillmark.llm.batches import batch_udf
from tillmark.llm.markup import parse_page
from tillmark.llm.warc import GZIP_MAGIC, Message, digest, format_record, record_id

# Payloads that expand beyond this size are reported in ``problem``, since a decompression bomb could exhaust memory.
MAX_DECOMPRESSED_BYTES = 256 << 20

_FIELDS_SCHEMA = "array<struct<name: string, value: string>>"
_RESPONSE_SCHEMA = f"""struct<
    identity: string, target_uri: string, date: string, text: string,
    metadata: struct<
        record_id: string, warc_headers: {_FIELDS_SCHEMA}, status_line: string, http_headers: {_FIELDS_SCHEMA},
        block_digest: string, payload_digest: string, digests_hold: boolean, payload_bytes: bigint,
        title: string, links: array<string>, problem: string>>"""

_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)
_CHUNK_SIZE = re.compile(rb"\s*+([0-9A-Fa-f]{1,15})[^\n]*\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
# Browsers scan this many leading bytes for a charset declaration.
_PRESCAN_BYTES = 1024
# A byte order mark (BOM) takes precedence over the declared charset.
_CHARSETS_BY_BOM = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
# Browsers decode these charsets as their supersets, and pages rely on that behaviour.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}
# Deflate expands by about 1000x at most, so a chunk this small cannot overshoot the size limit by much.
_DECOMPRESS_CHUNK_BYTES = 1 << 14


def derive_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Emit a JSON ``metadata`` record for each ``response``, plus a ``conversion`` record for HTML or text payloads.

    Each output row has the serialized ``record``, its ``record_type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``block_digest`` and ``content_length``, the ``source_payload_digest``, and any error message in ``problem``.

    Null records and other record types are skipped. A corrupt record or an undecodable payload produces only a metadata
    record describing the error. An empty page produces an empty conversion, and long pages are not truncated. IDs are
    derived from the source bytes, so duplicate rows produce identical records. Other input columns are ignored.
    """
    responses = records.select(
        batch_udf(_read_responses, _RESPONSE_SCHEMA)(col(record).cast("binary")).alias(
            "source"
        )
    )
    responses = responses.filter(isnotnull("source")).select("source.*")
    blocks = array(
        _block("metadata", "application/json", to_json("metadata")),
        _block("conversion", "text/plain; charset=utf-8", col("text")),
    )
    derived_df = responses.select("*", inline(blocks)).filter(isnotnull("block"))
    derived_df = derived_df.withColumns(
        {
            "record_id": record_id(col("record_type"), col("identity")),
            "block_digest": digest(col("block")),
        }
    )
    metadata_id = record_id(lit("metadata"), col("identity"))
    headers = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("metadata.record_id"),
        "WARC-Concurrent-To": when(col("record_type") == "conversion", metadata_id),
        "WARC-Block-Digest": col("block_digest"),
        "Content-Type": col("content_type"),
    }
    return derived_df.select(
        "record_type",
        "record_id",
        col("metadata.record_id").alias("refers_to"),
        "target_uri",
        "block_digest",
        octet_length("block").cast("bigint").alias("content_length"),
        col("metadata.payload_digest").alias("source_payload_digest"),
        "metadata.problem",
        format_record(headers, col("block")).alias("record"),
    )


def _block(record_type: str, content_type: str, block: Column) -> Column:
    type_cols = lit(record_type).alias("record_type"), lit(content_type).alias(
        "content_type"
    )
    return struct(*type_cols, block.alias("block"))


def _read_responses(records: pa.Array) -> list[dict | None]:
    return [None if raw is None else _read_response(raw) for raw in records.to_pylist()]


def _read_response(raw: bytes) -> dict | None:
    record = Message(raw)
    if record.get("warc-type", "response").lower() != "response":
        return None
    metadata = {
        "record_id": record.get("warc-record-id"),
        "warc_headers": record.fields,
    }
    text = None
    try:
        response = _parse_and_verify_response(record, metadata)
        text = _extract_plain_text(response, metadata)
    except (ValueError, zlib.error) as error:
        metadata["problem"] = str(error)
    source = {
        "target_uri": record.get("warc-target-uri"),
        "date": record.get("warc-date"),
    }
    return source | {
        "identity": hashlib.sha256(raw).hexdigest(),
        "text": text,
        "metadata": metadata,
    }


def _parse_and_verify_response(record: Message, metadata: dict) -> Message:
    """Parse a record's HTTP response and add its headers and digests to ``metadata``, computing any missing digests."""
    length = record.content_length
    if (
        not record.first_line.startswith("WARC/")
        or length is None
        or len(record.body) < length
    ):
        raise ValueError("not a whole WARC record")
    response = Message(block := record.body[:length])
    if not response.first_line.startswith("HTTP/"):
        raise ValueError("not an HTTP response")
    metadata.update(
        status_line=response.first_line,
        http_headers=response.fields,
        payload_bytes=len(response.body),
    )
    verification_results = set()
    for name, content in (("block", block), ("payload", response.body)):
        declared_digest = record.get(f"warc-{name}-digest")
        metadata[f"{name}_digest"] = (
            declared_digest or f"sha256:{hashlib.sha256(content).hexdigest()}"
        )
        verification_results.add(_verify_digest(declared_digest or "", content))
    metadata["digests_hold"] = min(verification_results - {None}, default=None)
    return response


def _verify_digest(declared_digest: str, content: bytes) -> bool | None:
    """Check a hex or Base32 digest against the content. Return None if the algorithm is unsupported."""
    algorithm, _, expected = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content, usedforsecurity=False).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _extract_plain_text(response: Message, metadata: dict) -> str | None:
    """Return all visible text, or None for a non-text payload. For HTML, add the title and links to ``metadata``."""
    content_type = response.get("content-type", "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/plain"):
        return None
    text = (
        _decode_payload(_extract_payload(response), content_type)
        .encode(errors="replace")
        .decode()
    )
    if "html" not in content_type:
        return text
    page = parse_page(text)
    metadata |= {"title": page.title, "links": page.links}
    return "\n".join(block.text for block in page.blocks)


def _decode_payload(payload: bytes, content_type: str) -> str:
    """Decode the payload using the charset from its BOM, header or markup, in that order, falling back to UTF-8."""
    for bom, charset in _CHARSETS_BY_BOM.items():
        if payload.startswith(bom):
            return payload.removeprefix(bom).decode(charset, errors="replace")
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        payload, 0, _PRESCAN_BYTES
    )
    try:
        charset = (
            codecs.lookup(charset_match[1].decode()).name if charset_match else "utf-8"
        )
        return payload.decode(
            _CHARSET_SUPERSETS.get(charset, charset), errors="replace"
        )
    except LookupError:
        return payload.decode(errors="replace")


def _extract_payload(response: Message) -> bytes:
    """Return the response body after decoding its transfer and content encodings."""
    body = response.body
    if "chunked" in response.get("transfer-encoding", "").lower() and _CHUNK_SIZE.match(
        body
    ):
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE.match(body, offset)) and (
            length := int(size_match[1], 16)
        ):
            offset = size_match.end() + length
            chunks.append(body[size_match.end() : offset])
        if offset > len(body) or (not size_match and body[offset:].strip()):
            raise ValueError("the chunked payload is cut short or damaged")
        body = b"".join(chunks)
    encoding = response.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    try:
        return _decompress(body, zlib.MAX_WBITS | 32)
    except zlib.error:
        if encoding != "deflate":
            raise
        # Some servers send raw deflate data without the zlib header.
        return _decompress(body, -zlib.MAX_WBITS)


def _decompress(body: bytes, window_bits: int) -> bytes:
    """Decompress a stream and any concatenated gzip members that follow it."""
    payload, offset = bytearray(), 0
    while offset == 0 or body.startswith(GZIP_MAGIC, offset):
        decompressor = zlib.decompressobj(window_bits)
        while not decompressor.eof:
            chunk = body[offset : offset + _DECOMPRESS_CHUNK_BYTES]
            payload += decompressor.decompress(chunk)
            if not chunk or len(payload) > MAX_DECOMPRESSED_BYTES:
                raise ValueError("the zipped payload is cut short or too large")
            offset += len(chunk) - len(decompressor.unused_data)
    return bytes(payload)
