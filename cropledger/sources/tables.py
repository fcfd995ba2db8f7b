"""Read input tables from ``<data_dir>/<name>.parquet`` or from an upstream job's ``Store``."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropledger.errors import MissingColumnsError, MissingInputError
from cropledger.operators.parallel import repartition_if_needed
from cropledger.schemas import (
    ESCAPED_SPACE,
    LINEAGE_COLUMNS,
    REPORT_FIELDS,
    TABLE_SCHEMAS,
    get_schema_ddl,
)
from cropledger.sources.filesystem import HadoopPath
from cropledger.sources.store import Store

ARCHIVE_TABLE = "price_records"

# Approximate input size per core for each micro-batch when a stream processes a backlog.
BATCH_BYTES_PER_CORE = 2**28


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` listing the missing required columns."""
    present = set(df.columns)
    missing = [column for column in required if column not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    return df


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``, as Parquet or in a ``Store``."""
    return HadoopPath(spark, f"{data_dir}/{name}.parquet").exists() or name in Store(
        spark, data_dir
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and select the columns declared in its schema."""
    df = load_table(spark, data_dir, name)
    return require_columns(df, TABLE_SCHEMAS[name], name).select(*TABLE_SCHEMAS[name])


def read_price_records(
    spark: SparkSession, data_dir: str, table: str = ARCHIVE_TABLE
) -> DataFrame:
    """Read typed reports and their record IDs from the archive or a ``table`` derived from it."""
    columns = ("record_id", *REPORT_FIELDS)
    return require_columns(load_table(spark, data_dir, table), columns, table).select(
        *columns
    )


def read_raw_reports(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read raw reports with their lineage columns, normalizing names such as ``Min_x0020_Price``."""
    columns = (*LINEAGE_COLUMNS, *REPORT_FIELDS, *extra_columns)
    raw_df = load_table(spark, data_dir, "raw_prices")
    raw_df = raw_df.toDF(
        *(name.replace(ESCAPED_SPACE, "_").lower() for name in raw_df.columns)
    )
    return repartition_if_needed(
        require_columns(raw_df, columns, "raw_prices").select(*columns),
        *LINEAGE_COLUMNS,
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a Parquet file stream."""
    location = HadoopPath(spark, f"{data_dir}/{name}.parquet")
    if not location.exists():
        raise MissingInputError(f"{data_dir} holds no table '{name}'")
    # The file source accepts a directory or a glob, but not the plain path of a single file.
    source_path = (
        str(location) if location.is_folder() else f"{data_dir}/{{{name}.parquet}}"
    )
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(get_schema_ddl(name)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark ignores files more than a week older than the newest file seen.
    return reader.option("maxFileAge", "36500d").parquet(source_path)


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when any of the table's files is added, removed or rewritten."""
    location = HadoopPath(spark, f"{data_dir}/{name}.parquet")
    paths = [str(location)] if location.exists() else Store(spark, data_dir).paths(name)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def create_small_table(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a small list of dicts. Missing keys become null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load all columns of a table from Parquet, falling back to the ``Store``."""
    location = HadoopPath(spark, f"{data_dir}/{name}.parquet")
    if location.exists():
        return spark.read.parquet(str(location))
    return Store(spark, data_dir).read(name)
