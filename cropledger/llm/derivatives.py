"""Derive metadata and plain-text records from WARC response records."""

from __future__ import annotations

import json
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame

from cropledger.llm import warc_format as warc
from cropledger.llm.batches import map_batches
from cropledger.llm.markup import parse_page
from cropledger.llm.warc_format import MalformedRecordError, Message

HTML_TYPES = ("text/html", "application/xhtml+xml")

# Maps output columns to the WARC header fields they expose.
_COLUMNS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "concurrent_to": "WARC-Concurrent-To",
    "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "block_digest": "WARC-Block-Digest",
    "source_block_digest": "Source-Block-Digest",
    "source_payload_digest": "Source-Payload-Digest",
}


def derive_records(records: DataFrame) -> DataFrame:
    """Derive WARC records that refer to each response in the binary ``record`` column.

    - ``metadata``: JSON with all of the source's WARC and HTTP headers in order, plus the title,
      language, meta elements and links for HTML. ``WARC-Concurrent-To`` points to the conversion.
    - ``conversion``: all visible text of a successful HTML or plain-text response, in UTF-8 with
      one block per line. An empty page produces an empty conversion.

    Both inherit the source's URI, date and digests; missing digests are computed. Record ids are
    derived from the source's id and content, so reruns are idempotent and duplicate rows produce
    duplicate records. Each output row holds the serialized ``record`` and its main header fields.

    ``problem`` holds the error message for an invalid source. A response that cannot be parsed or
    fails digest validation produces only metadata. A null or unparseable record produces a row
    with only ``problem`` set. Other record types are skipped, and other columns are ignored.
    """

    def derive_batch(batch: pa.RecordBatch) -> list[dict]:
        return [
            row
            for raw in batch["record"].to_pylist()
            for row in _derive_from_record(raw)
        ]

    string_columns = ", ".join(f"{name} string" for name in (*_COLUMNS, "problem"))
    return map_batches(
        records.select("record"), derive_batch, f"{string_columns}, record binary"
    )


def _derive_from_record(raw: bytes | None) -> Iterator[dict]:
    try:
        source = warc.parse_record(raw)
    except MalformedRecordError as error:
        yield {"problem": str(error)}
        return
    if source.get("WARC-Type") != "response":
        return
    response = Message.parse(source.body)
    metadata = {"warc_fields": source.fields}
    text = None
    try:
        metadata["http"] = {
            "status": warc.parse_status_code(response),
            "fields": response.fields,
        }
        _check_digests(source, response)
        if 200 <= metadata["http"]["status"] < 300:
            text, metadata["html"] = _extract_content(response)
    except MalformedRecordError as error:
        metadata["problem"] = str(error)

    inherited = _inherited_fields(source, response)
    if text is not None:
        conversion_row = _row(
            "conversion", "text/plain; charset=utf-8", text, inherited
        )
        inherited["WARC-Concurrent-To"] = conversion_row["record_id"]
        yield conversion_row
    metadata_row = _row("metadata", "application/json", json.dumps(metadata), inherited)
    yield {**metadata_row, "problem": metadata.get("problem")}


def _check_digests(source: Message, response: Message) -> None:
    if warc.is_digest_mismatch(source.get("WARC-Block-Digest"), source.body):
        raise MalformedRecordError("block digest does not match")
    # Crawlers differ on whether the payload digest is computed before or after dechunking.
    expected = source.get("WARC-Payload-Digest")
    payloads = (response.body, warc.extract_payload(response))
    if not source.get("WARC-Truncated") and all(
        warc.is_digest_mismatch(expected, payload) for payload in payloads
    ):
        raise MalformedRecordError("payload digest does not match")


def _extract_content(response: Message) -> tuple[str | None, dict | None]:
    """Return the response's text and HTML metadata, each None if not applicable."""
    media_type = (response.get("Content-Type") or "").partition(";")[0].strip().lower()
    if media_type not in HTML_TYPES:
        return (
            warc.decode_payload(response) if media_type == "text/plain" else None
        ), None
    page = parse_page(warc.decode_payload(response))
    html_metadata = {
        name: getattr(page, name) for name in ("title", "language", "metas", "links")
    }
    return "\n".join(page.lines), html_metadata


def _inherited_fields(source: Message, response: Message) -> dict[str, str | None]:
    payload_digest = source.get("WARC-Payload-Digest")
    return {
        "WARC-Refers-To": source.get("WARC-Record-ID"),
        "WARC-Target-URI": source.get("WARC-Target-URI"),
        "WARC-Date": source.get("WARC-Date"),
        "Source-Block-Digest": source.get("WARC-Block-Digest")
        or warc.compute_digest(source.body),
        "Source-Payload-Digest": payload_digest
        or warc.compute_digest(warc.extract_payload(response)),
    }


def _row(
    warc_type: str, content_type: str, content: str, inherited: dict[str, str | None]
) -> dict:
    block = content.encode()
    uuid_name = (
        f"{warc_type} {inherited['WARC-Refers-To']} {inherited['Source-Block-Digest']}"
    )
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, uuid_name).urn}>",
        **inherited,
        "WARC-Block-Digest": warc.compute_digest(block),
        "Content-Type": content_type,
    }
    columns = {column: fields.get(field) for column, field in _COLUMNS.items()}
    return {**columns, "record": warc.format_record(fields, block)}
