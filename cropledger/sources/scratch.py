"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cropledger.errors import InputError
from cropledger.sources.filesystem import HadoopPath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Without AQE partition coalescing, a table is repartitioned to one file per _SOURCE_BYTES_PER_FILE
# of input, provided that reduces the file count by a factor of at least _LEAST_REDUCTION.
_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_SOURCE_BYTES_PER_FILE = 32 * 2**20
_LEAST_REDUCTION = 8

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise InputError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cropledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in this context when it exits, not at application exit."""
    with HadoopPath(spark, _get_application_folder(spark)).temporary_folder(
        "scope"
    ) as scope_dir:
        token = _scope_folder.set(str(scope_dir))
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage and gives the planner the table's actual size instead of an estimate.
    """
    return _write(_compact_partitions(df))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return (
        _write(_compact_partitions(df).observe(observation, *metric_exprs)),
        observation.get,
    )


def _write(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition to avoid writing small files when AQE does not coalesce shuffle partitions."""
    spark = df.sparkSession
    if all(spark.conf.get(setting) == "true" for setting in _AQE_COALESCE_SETTINGS):
        return df
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, input_bytes // _SOURCE_BYTES_PER_FILE
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_files)
        if _LEAST_REDUCTION * num_files <= shuffle_partitions
        else df
    )


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        _application_folders[key] = str(
            HadoopPath(spark, checkpoint_dir).new_temporary_folder("cropledger")
        )
    return _application_folders[key]
