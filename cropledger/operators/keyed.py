"""Deduplication, grouping and joins by key."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the ``order`` columns."""
    return _reduce_per_key(rows, keys, order, F.min)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    together: Sequence[str] = (),
) -> DataFrame:
    """Return the last row for each key, ordered by the ``order`` columns.

    See ``group_by_hashed_key`` for ``together``.
    """
    return _reduce_per_key(rows, keys, order, F.max, together)


def group_by_hashed_key(
    rows: DataFrame, keys: Sequence[str], together: Sequence[str] = ()
) -> GroupedData:
    """Group by ``keys`` with a leading hash that speeds up comparisons in sort-based aggregation.

    Each task's output is clustered by the key columns in ``together``, which improves compression.
    """
    hashes = (F.xxhash64(*columns) for columns in (together, keys) if columns)
    return rows.groupBy(*hashes, *keys)


def _reduce_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    together: Sequence[str] = (),
) -> DataFrame:
    """Select one row per key using ``agg_func``.

    Unlike a window, partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    reduced_df = group_by_hashed_key(rows, keys, together).agg(
        agg_func(F.struct(*order, *value_columns)).alias("_row")
    )
    return reduced_df.select(*keys, "_row.*").select(*rows.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each join key appears once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = (
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined_df.drop(*right_keys.values())


def join_summaries(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two summaries that have one row per key, or one row each if there are no keys."""
    combined_df = left.unionByName(right, allowMissingColumns=True)
    agg_exprs = [
        F.max(name).alias(name) for name in combined_df.columns if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*agg_exprs)
