"""Tests for WARC derivatives and lossless file round trips. All records and corruption are synthetic."""

import gzip
import json
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest

from cropledger.errors import InputError
from cropledger.llm import jobs
from cropledger.llm.derivatives import derive_records
from cropledger.llm.warc_files import read_warc, write_warc
from cropledger.llm.warc_format import format_record
from tests.llm.support import with_conflicting_columns

PAGE = "<html lang=fr><title>Café</title><nav><a href='/a?b&amp;c'>Menu</a></nav><p>Un café"
HTML_CONTENT_TYPE = "Content-Type: text/html"


def digest(content: bytes) -> str:
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def response(
    name: str,
    body: bytes,
    http_headers: str = HTML_CONTENT_TYPE,
    status: int = 200,
    **fields,
) -> bytes:
    block = f"HTTP/1.1 {status} Any\r\n{http_headers}\r\n\r\n".encode() + body
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Target-URI": f"http://example.test/{name}",
        "WARC-Date": "2026-01-01T00:00:00Z",
        "WARC-Block-Digest": digest(block),
    }
    return format_record(default_fields | fields, block)


def table(spark, records):
    return spark.createDataFrame([(record,) for record in records], "record binary")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, int(fields["Content-Length"])) == ("WARC/1.1", len(block))
    assert fields["WARC-Block-Digest"] == digest(block)
    return fields, block


def test_derivatives_reference_source_and_preserve_its_fields(spark):
    http_headers = f"{HTML_CONTENT_TYPE}\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\tfolded"
    source = response(
        "one", PAGE.encode(), http_headers, **{"WARC-IP-Address": "192.0.2.1"}
    )
    source_df = with_conflicting_columns(
        table(spark, [source] * 2), "record_id problem"
    )
    derived = derive_records(source_df).sort("warc_type").collect()
    assert len(derived) == 4 and derived[::2] == derived[1::2]
    (conversion_fields, text), (metadata_fields, metadata_json) = (
        parse_record(row.record) for row in derived[::2]
    )
    source_fields, _ = parse_record(source)
    for fields in (conversion_fields, metadata_fields):
        assert fields["WARC-Refers-To"] == "one"
        assert fields["Source-Block-Digest"] == source_fields["WARC-Block-Digest"]
        assert fields["Source-Payload-Digest"] == digest(PAGE.encode())
        assert all(
            fields[name] == source_fields[name]
            for name in ("WARC-Date", "WARC-Target-URI")
        )
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == conversion_fields["WARC-Record-ID"]
        != derived[2].record_id
    )
    assert text.decode() == "Menu\nUn café"
    http_fields = [
        ["Content-Type", "text/html"],
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b folded"],
    ]
    assert json.loads(metadata_json) == {
        "warc_fields": list(map(list, source_fields.items())),
        "http": {"status": 200, "fields": http_fields},
        "html": {"title": "Café", "language": "fr", "metas": {}, "links": ["/a?b&c"]},
    }


def test_payloads_are_dechunked_decompressed_and_decoded(spark):
    compressed = gzip.compress("é".encode())
    chunked_body = b"".join(
        b"%x;note\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:5], compressed[5:], b"")
    )
    http_headers = (
        f"{HTML_CONTENT_TYPE}\r\nTransfer-Encoding: chunked\r\ncontent-encoding: GZIP"
    )
    records = [
        response(
            "chunked",
            chunked_body,
            http_headers,
            **{"WARC-Payload-Digest": digest(compressed)},
        ),
        response("field", b"\xe9", f"{HTML_CONTENT_TYPE}; charset=ISO-8859-1"),
        response(
            "meta",
            b"<meta charset='latin1'>\xe9",
            f"{HTML_CONTENT_TYPE}; charset=nonsense",
        ),
        response("mark", "é".encode("utf-16"), "Content-Type: text/plain"),
        response("empty", b""),
        response("long", b"<p>x" * 100_000),
    ]
    converted = (
        derive_records(table(spark, records))
        .filter("warc_type = 'conversion'")
        .collect()
    )
    texts = {row.refers_to: parse_record(row.record)[1].decode() for row in converted}
    accented_texts = dict.fromkeys(("chunked", "field", "meta", "mark"), "é")
    assert texts == accented_texts | {"empty": "", "long": "\n".join("x" * 100_000)}


def test_unconvertible_records_yield_metadata_or_errors(spark):
    records = [
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response("absent", b"<p>Not found", status=404),
        response("altered", b"<p>true").replace(b"true", b"fake"),
        response("payload", b"<p>x", **{"WARC-Payload-Digest": digest(b"other")}),
        response(
            "packed", b"\xffnot gzip", f"{HTML_CONTENT_TYPE}\r\nContent-Encoding: gzip"
        ),
        response("request", b"", **{"WARC-Type": "request"}),
        response("short", b"<p>cut off")[:-9],
        b"noise",
        None,
    ]
    derived = derive_records(table(spark, records)).collect()
    assert [(row.warc_type, row.refers_to, row.problem) for row in derived] == [
        ("metadata", "image", None),
        ("metadata", "absent", None),
        ("metadata", "altered", "block digest does not match"),
        ("metadata", "payload", "payload digest does not match"),
        ("metadata", "packed", "payload cannot be unpacked"),
        (None, None, "record is cut short"),
        *[(None, None, "not a WARC record")] * 2,
    ]


def test_records_round_trip_and_are_readable_by_offset(spark, tmp_path):
    nested_record = response("outer", b"\0\xff\r\n\r\n" + response("inner", b"x"))
    records = [nested_record, *(response(str(i), b"y" * 100_000) for i in range(60))]
    warc_dir = str(tmp_path / "a b")
    index_df = write_warc(table(spark, [*records, None]).repartition(2), warc_dir)
    assert sorted(row.record for row in read_warc(spark, warc_dir).collect()) == sorted(
        records
    )
    index_entry = index_df.filter("record_id = 'outer'").first()
    file_bytes = Path(warc_dir, Path(index_entry.file).name).read_bytes()
    assert (
        gzip.decompress(file_bytes[index_entry.offset :][: index_entry.length])
        == nested_record
    )
    with pytest.raises(InputError, match="not empty"):
        write_warc(table(spark, records), warc_dir)


def test_derivatives_job_skips_and_reports_corrupt_records(spark, tmp_path, out_dir):
    first, second, third = (response(name, b"<p>" + name.encode()) for name in "abc")
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    assert jobs.build_archive_derivatives(spark, str(crawl_dir)).isEmpty()
    (crawl_dir / "plain.warc").write_bytes(first + b"stray\nbytes\n" + second)
    (crawl_dir / "cut.warc.gz").write_bytes(
        gzip.compress(third) + gzip.compress(first)[:30]
    )
    index_rows = jobs.build_archive_derivatives(
        spark, str(crawl_dir), out_dir
    ).collect()
    assert sorted(row.refers_to for row in index_rows if row.file) == list("aabbcc")
    assert [row.problem for row in index_rows if not row.file] == [
        "not a WARC record"
    ] * 2
    assert read_warc(spark, f"{out_dir}/derivatives").count() == 6
