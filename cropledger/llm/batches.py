"""Helpers for applying Arrow functions to a DataFrame in batches of bounded byte size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cropledger
from cropledger.sources.filesystem import HadoopPath
from cropledger.sources.scratch import get_checkpoint_dir

# Size limit for the Arrow batches sent to a Python worker, unless the session already sets one.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 * 2**20

BATCH_BYTES = 2 * 2**20

# A function's result for one batch: a dict of columns by name, or a list of row dicts.
BatchResult = dict | list[dict]

_prepared_applications: set[str] = set()


def with_computed_columns(
    df: DataFrame,
    input_col: Column | str,
    compute: Callable[[pa.Array], BatchResult],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl``, computed from batches of ``input_col``.

    Only ``input_col`` is sent to Python, and each row is computed once however the result is used.
    """
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in limit_batch_size(
            (pa.record_batch({"_": array}) for array in arrays), batch_bytes
        ):
            yield _to_record_batch(
                compute(batch.column(0)), arrow_schema
            ).to_struct_array()

    compute_udf = F.arrow_udf(compute_batches, spark_schema)
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in df.drop(*spark_schema.names).columns
    ]
    return df.select(*passthrough_cols, F.inline(F.array(compute_udf(input_col))))


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], BatchResult],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each input batch to any number of output rows matching ``schema_ddl``."""
    return map_partitions(
        df, lambda batches: map(transform, batches), schema_ddl, batch_bytes
    )


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchResult]],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but for a function that keeps state across a partition's batches."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def transform_partition(batches):
        for result in transform(limit_batch_size(batches, batch_bytes)):
            yield _to_record_batch(result, arrow_schema)

    return df.mapInArrow(transform_partition, schema_ddl)


def map_groups(
    df: DataFrame,
    keys: list[str],
    transform: Callable[[pa.Table], BatchResult],
    schema_ddl: str,
) -> DataFrame:
    """Map each group to output rows matching ``schema_ddl``. The caller must bound the group size."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def transform_group(group):
        return pa.Table.from_batches([_to_record_batch(transform(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(transform_group, schema_ddl)


def limit_batch_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into batches of at most ``max_bytes``. An oversized row gets its own batch."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        chunk for batch in batches for chunk in split_by_size(batch, max_bytes)
    ):
        if buffer and buffered_bytes + chunk.nbytes > max_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def split_by_size(
    batch: pa.Array | pa.RecordBatch, max_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield non-empty slices of ``batch``, each either a single row or at most ``max_bytes``."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_by_size(batch.slice(0, len(batch) // 2), max_bytes)
        yield from split_by_size(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _to_record_batch(result: BatchResult, schema: pa.Schema) -> pa.RecordBatch:
    if isinstance(result, list):
        return pa.RecordBatch.from_pylist(result, schema)
    return pa.record_batch({name: result[name] for name in schema.names}).cast(schema)


def _prepare_session(spark: SparkSession) -> None:
    """Set a default Arrow batch size limit and ship this package to the executors if needed."""
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _prepared_applications:
        return
    package_dir = Path(cropledger.__file__).parent
    zip_buffer = io.BytesIO()
    # If the package was imported from an archive, the executors already have that archive.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        staging_dir = HadoopPath(spark, get_checkpoint_dir(spark)).new_temporary_folder(
            "code"
        )
        zip_path = staging_dir / f"{package_dir.name}.zip"
        zip_path.publish_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path.uri())
    _prepared_applications.add(sc.applicationId)
