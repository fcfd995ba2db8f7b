"""Helpers for adding columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its name, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Predicate pushdown inlines a projected expression into every downstream filter that references
    it, which would parse the same string repeatedly. A single-row generator prevents this.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *passthrough_columns, F.inline(F.array(F.struct(*columns)))
    )


def explode_range(df: DataFrame, start: Column, end: Column, name: str) -> DataFrame:
    """Repeat each row for every value of column ``name`` from ``start`` to ``end``, inclusive.

    The range is exploded in chunks to limit array size.
    """
    chunk_size = 2**16
    chunks_df = df.withColumn(
        name, F.explode(F.sequence(start, end, F.lit(chunk_size)))
    )
    return chunks_df.withColumn(
        name, F.explode(F.sequence(name, F.least(F.col(name) + chunk_size - 1, end)))
    )
