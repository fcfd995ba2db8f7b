"""Read and write WARC files as DataFrames. Tasks stream the files, so none has to fit in memory.

Any filesystem accessible to both Spark and PyArrow works: a shared disk, HDFS or an object store.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.errors import InputError
from cropledger.llm import warc_format as warc
from cropledger.llm.batches import BATCH_BYTES, map_partitions
from cropledger.llm.warc_format import MalformedRecordError, Message
from cropledger.sources.filesystem import HadoopPath
from cropledger.sources.scratch import materialize

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 2**20


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files as ``file``, 0-based ``number`` and ``record``.

    Each file is read by a single task because gzip is not splittable. Corrupt data neither fails
    the job nor is silently dropped: it yields a row whose ``record`` is malformed, or null if the
    rest of the file is unreadable.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(input_dir).select(F.col("_metadata.file_path").alias("file"))
    return map_partitions(
        files, _read_files, "file string, number bigint, record binary"
    )


def write_warc(records: DataFrame, output_dir: str) -> DataFrame:
    """Write each non-null ``record`` as a separate gzip member, one file per partition.

    ``output_dir`` must be new or empty. Each file is written under a temporary name and renamed
    when complete, so a retried task overwrites its own output. Returns an index of each
    ``record_id`` with its ``file``, ``offset`` and ``length``.
    """
    output_path = HadoopPath(records.sparkSession, output_dir)
    if output_path.names():
        raise InputError(f"{output_dir} is not empty")
    uri = output_path.uri()
    schema = "record_id string, file string, offset bigint, length bigint"
    non_null_records = records.select("record").dropna()
    return materialize(
        map_partitions(
            non_null_records, lambda batches: _write_file(batches, uri), schema
        )
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for uri in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        rows, buffered_bytes = [], 0
        for index, record in enumerate(_read_file(uri)):
            rows.append({"file": uri, "number": index, "record": record})
            buffered_bytes += len(record or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield rows
                rows, buffered_bytes = [], 0
        yield rows


def _read_file(uri: str) -> Iterator[bytes | None]:
    fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(fs.open_input_stream(path, compression=None)) as stream:
        is_gzipped = stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        try:
            yield from _split_records(
                gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split records by Content-Length. For invalid data between them, yield only its first line."""
    skipping = False
    while header := stream.readline(_MAX_HEADER_BYTES):
        if not header.startswith(b"WARC/"):
            if header.strip() and not skipping:
                skipping = True
                yield header
            continue
        skipping = False
        while (line := stream.readline(_MAX_HEADER_BYTES - len(header))).strip():
            header += line
        try:
            remaining, parts = warc.parse_content_length(Message.parse(header)), [
                header,
                line,
            ]
        except MalformedRecordError:
            skipping = True
            yield header
            continue
        while remaining and (part := stream.read(min(remaining, BATCH_BYTES))):
            parts.append(part)
            remaining -= len(part)
        yield b"".join(parts if remaining else (*parts, warc.RECORD_TERMINATOR))


def _write_file(
    batches: Iterator[pa.RecordBatch], output_uri: str
) -> Iterator[list[dict]]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, output_dir = _resolve_filesystem(output_uri)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_name = f".{uuid4().hex}.draft"
    fs.create_dir(output_dir)
    with fs.open_output_stream(f"{output_dir}/{temp_name}", compression=None) as stream:
        for batch in chain([first_batch], batches):
            rows = []
            for record in batch["record"].to_pylist():
                location = {
                    "file": f"{output_uri}/{file_name}",
                    "offset": stream.tell(),
                }
                length = stream.write(gzip.compress(record, compresslevel=6, mtime=0))
                record_id = Message.parse(record).get("WARC-Record-ID")
                rows.append({"record_id": record_id, **location, "length": length})
            yield rows
    fs.move(f"{output_dir}/{temp_name}", f"{output_dir}/{file_name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
