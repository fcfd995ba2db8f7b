"""Corpus table definitions and shared helpers for operators that compare documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.operators.lookup import LookupTable
from cropledger.operators.parallel import repartition_if_needed
from cropledger.sources.scratch import materialize, new_scratch_path, scratch_scope
from cropledger.sources.tables import load_table, require_columns

TABLES = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "labels": ("doc_id", "quality", "toxic"),
}

# Annotations join on both id and text hash, so duplicate or null ids do not cause mismatches.
IDENTITY_COLUMNS = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full corpus table, repartitioning it if it has too few row groups to use all cores."""
    table = require_columns(load_table(spark, data_dir, name), TABLES[name], name)
    return repartition_if_needed(table, TABLES[name][0])


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def identity() -> list[Column]:
    """Return the expressions that compute a document's ``IDENTITY_COLUMNS``."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left", likely_few: bool = False
) -> DataFrame:
    """Join documents to annotations on ``IDENTITY_COLUMNS``, using a hash join to avoid sorting text.

    Except in semi and anti joins, the non-key columns of ``annotations`` replace document columns
    of the same name. If ``likely_few`` is set, the annotations are measured and broadcast when
    small enough, which also avoids shuffling the text.
    """
    lookup = (
        LookupTable.derived(annotations)
        if likely_few
        else LookupTable(annotations, is_small=False)
    )
    build_side = lookup.table if lookup.is_small else annotations.hint("shuffle_hash")
    same_id = F.col("doc.doc_id").cast("bigint").eqNullSafe(F.col("found.doc_id"))
    same_text = F.xxhash64(F.coalesce("doc.text", F.lit(""))) == F.col(
        "found.text_hash"
    )
    if how in ("left_semi", "left_anti"):
        return docs.alias("doc").join(
            build_side.alias("found"), same_id & same_text, how
        )
    docs = docs.drop(*annotations.drop(*IDENTITY_COLUMNS).columns)
    joined = docs.alias("doc").join(build_side.alias("found"), same_id & same_text, how)
    return joined.drop(*(F.col(f"found.{name}") for name in IDENTITY_COLUMNS))


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: list[str],
    identity: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to their per-group summary, salting hot keys by the ``identity`` columns."""
    return LookupTable.stored(materialize(summary)).join(
        df, keys, how, identity=identity
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables and shuffle files."""
    path = new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope(spark):
            result = compute()
            result.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(result.schema).parquet(path)
