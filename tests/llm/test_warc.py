"""All crawl records in these tests, including the malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib

import pytest
from pyspark.errors import PythonException

from tests.llm import support
from tillmark.llm.derivatives import derive_records
from tillmark.llm.warc import read_warc, write_warc
from tillmark.operators.frames import from_records

PAGE = "<title>Café</title><nav><a href='/a?x=1&amp;y'>Home</a></nav><p>Crème  brûlée<script>no</script>"
HTML = "Content-Type: text/html; charset=utf-8"


def make_response_record(name, payload, headers=HTML, kind="response", digest=None):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    digest = (
        digest or f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2020-02-03T04:05:06Z\r\n"
        f"WARC-Target-URI: http://example.com/{name}\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}"
    )
    return warc_header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def table(spark, records):
    return from_records(
        spark, ({"record": record} for record in records), "record binary"
    )


def parse_and_verify_record(record):
    """Verify a derived record's length and digest, then return its header fields and decoded block."""
    warc_header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    block = rest.removesuffix(b"\r\n\r\n")
    assert int(fields["Content-Length"]) == len(block) == len(rest) - 4
    assert fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
    return fields, block.decode()


def collect_derived_records(spark, records):
    rows = derive_records(table(spark, records)).collect()
    return {
        (row.refers_to, row.record_type): parse_and_verify_record(row.record)
        for row in rows
    }


def test_response_yields_linked_metadata_and_conversion_records_and_preserves_headers(
    spark,
):
    source = make_response_record(
        "a", PAGE.encode(), f"{HTML}\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n c"
    )
    records = collect_derived_records(spark, [source])
    (metadata_fields, block), (conversion_fields, text) = (
        records["<urn:test:a>", kind] for kind in ("metadata", "conversion")
    )
    assert text == "Home\nCrème brûlée"
    assert (
        conversion_fields["WARC-Concurrent-To"]
        == metadata_fields["WARC-Record-ID"]
        != conversion_fields["WARC-Record-ID"]
    )
    for fields in (metadata_fields, conversion_fields):
        source_ref = [
            fields[f"WARC-{name}"] for name in ("Refers-To", "Target-URI", "Date")
        ]
        assert source_ref == [
            "<urn:test:a>",
            "http://example.com/a",
            "2020-02-03T04:05:06Z",
        ]
    metadata = json.loads(block)
    header_lines = [
        f"{field['name']}: {field['value']}" for field in metadata["warc_headers"]
    ]
    assert header_lines == source.decode().partition("\r\n\r\n")[0].split("\r\n")[1:]
    assert f"WARC-Payload-Digest: {metadata['payload_digest']}" in header_lines
    assert [field["value"] for field in metadata["http_headers"]][1:] == ["a", "b c"]
    assert (metadata["title"], metadata["links"], metadata["digests_hold"]) == (
        "Café",
        ["/a?x=1&y"],
        True,
    )


def test_encoded_empty_and_long_payloads_are_converted(spark):
    gzipped = gzip.compress("<p>zipé".encode())
    long_text = "word " * 500_000 + "end"
    chunked = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    cases = {
        "zipé": (
            chunked,
            f"{HTML}\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked",
        ),
        "é": ("<meta charset='latin-1'>é".encode("latin-1"), "Content-Type: text/html"),
        "<b>\ufffd": (b"<b>\xff", "Content-Type: text/plain; charset=unheard-of"),
        "": (b"", HTML),
        long_text: (long_text.encode(), HTML),
    }
    records = collect_derived_records(
        spark, [make_response_record(i, *case) for i, case in enumerate(cases.values())]
    )
    assert [
        records[f"<urn:test:{i}>", "conversion"][1] for i in range(len(cases))
    ] == list(cases)


def test_compressed_payloads_are_fully_converted(spark):
    long_text = random.Random(0).randbytes(100_000).hex()
    cases = {
        f"one {long_text} two": (
            b"".join(
                gzip.compress(part.encode()) for part in ("one ", long_text, "", " two")
            ),
            "gzip",
        ),
        "padded": (gzip.compress(b"padded") + b"\r\n", "gzip"),
        "wrapped": (zlib.compress(b"wrapped"), "deflate"),
        "bare": (zlib.compress(b"bare", wbits=-zlib.MAX_WBITS), "deflate"),
    }
    sources = [
        (body, f"{HTML}\r\nContent-Encoding: {encoding}")
        for body, encoding in cases.values()
    ]
    records = collect_derived_records(
        spark, [make_response_record(i, *source) for i, source in enumerate(sources)]
    )
    assert [
        records[f"<urn:test:{i}>", "conversion"][1] for i in range(len(cases))
    ] == list(cases)


def test_charset_detection_follows_browser_rules(spark):
    cases = {
        "“5 €”": (
            "“5 €”".encode("cp1252"),
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        "wide é": ("wide é".encode("utf-16"), HTML),
        "marked é": (
            "marked é".encode("utf-8-sig"),
            "Content-Type: text/html; charset=latin-1",
        ),
    }
    records = collect_derived_records(
        spark, [make_response_record(i, *case) for i, case in enumerate(cases.values())]
    )
    assert [
        records[f"<urn:test:{i}>", "conversion"][1] for i in range(len(cases))
    ] == list(cases)


def test_truncated_payload_is_reported_and_not_partially_converted(spark):
    gzip_headers = f"{HTML}\r\nContent-Encoding: gzip"
    chunked_headers = f"{HTML}\r\nTransfer-Encoding: chunked"
    sources = [
        make_response_record(
            "member", gzip.compress(b"one") + gzip.compress(b"two")[:-9], gzip_headers
        ),
        make_response_record("chunk", b"3\r\none\r\nff\r\ntwo", chunked_headers),
        make_response_record(
            "size", b"3\r\none\r\n?\r\ntwo\r\n0\r\n\r\n", chunked_headers
        ),
    ]
    rows = derive_records(table(spark, sources)).collect()
    assert [(row.record_type, "cut short" in row.problem) for row in rows] == [
        ("metadata", True)
    ] * len(sources)


def test_malformed_and_non_text_records_yield_only_metadata(spark):
    sources = [
        None,
        b"",
        make_response_record("request", b"", kind="request"),
        make_response_record(
            "image", b"\x89PNG", "Content-Type: image/png", digest="sha1:WRONG"
        ),
        make_response_record("short", PAGE.encode())[:-20],
        make_response_record(
            "unzip", b"not zipped", f"{HTML}\r\nContent-Encoding: gzip"
        ),
    ]
    records = collect_derived_records(spark, sources)
    assert {kind for _, kind in records} == {"metadata"}
    metadata_by_id = {
        record_id: json.loads(block) for (record_id, _), (_, block) in records.items()
    }
    has_problem = {
        record_id: "problem" in metadata
        for record_id, metadata in metadata_by_id.items()
    }
    assert has_problem == {
        None: True,
        "<urn:test:image>": False,
        "<urn:test:short>": True,
        "<urn:test:unzip>": True,
    }
    assert metadata_by_id["<urn:test:image>"]["digests_hold"] is False


def test_handles_duplicate_rows_empty_input_and_extra_columns(spark):
    df = support.with_conflicting_columns(
        table(spark, [make_response_record("a", b"text")] * 2)
    ).selectExpr("*", "1 AS record_id")
    records = derive_records(df).collect()
    assert (len(records), len(set(records))) == (4, 2)
    assert derive_records(df.limit(0)).isEmpty()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip_preserves_records(spark, tmp_path, compression):
    records = [
        make_response_record("bytes", bytes(range(256))),
        make_response_record("nested", make_response_record("inner", b"")),
        make_response_record("empty", b""),
    ]
    write_warc(
        table(spark, [*records, None]).repartition(2),
        str(tmp_path / "out"),
        compression,
    )
    assert sorted(
        row.record for row in read_warc(spark, str(tmp_path / "out")).collect()
    ) == sorted(records)


def test_reads_multi_member_gzip_and_rejects_truncated_file(spark, tmp_path):
    records = [make_response_record("a", b"one"), make_response_record("b", b"two")]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "cut.warc").write_bytes(b"".join(records)[:-10])
    rows = (
        read_warc(spark, str(tmp_path / "whole.warc.gz"))
        .select("offset", "record")
        .collect()
    )
    assert rows == [(0, records[0]), (len(records[0]), records[1])]
    with pytest.raises(PythonException, match="no whole WARC record"):
        read_warc(spark, str(tmp_path / "cut.warc")).collect()
