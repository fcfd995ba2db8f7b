"""Row numbers and running aggregates for groups too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropledger.functions.literals import constant_array
from cropledger.operators.keyed import join_null_safe
from cropledger.operators.lookup import LookupTable
from cropledger.sources.scratch import materialize

# Number of consecutive steps in a block. Each block is processed by a single task.
STEPS_PER_BLOCK = 100_000


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column ``name`` with a 1-based row number per key. ``order`` must have no ties.

    Rows are range-partitioned and sorted, so a hot key spans many partitions. The row number is
    the position within the partition plus the key's row count in earlier partitions. The sorted
    rows are materialized first so that counts and positions stay consistent across task retries.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = sorted_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    if keys:
        running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
        offsets_df = partition_stats_df.select(
            *keys, "_slice", (running_count - F.col("_last_place")).alias("_shift")
        )
        # Each join key matches at most one partition's rows, so this join is not skewed.
        sorted_df = join_null_safe(
            sorted_df, LookupTable.derived(offsets_df).table, [*keys, "_slice"], "left"
        )
        offset = F.col("_shift")
    else:
        offset = _partition_offset(partition_stats_df)
    return sorted_df.select(*df.columns, (F.col("_place") + offset).alias(name))


def _partition_offset(partition_stats_df: DataFrame) -> Column:
    """Return the row number offset of each partition when there are no keys.

    There is only one offset per shuffle partition, few enough to embed in the plan as a literal.
    """
    offsets, running_count = {}, 0
    for partition_id, row_count, last_position in sorted(partition_stats_df.collect()):
        running_count += row_count
        offsets[partition_id] = running_count - last_position
    offset_list = [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]
    return constant_array(offset_list, "bigint")[F.col("_slice")]


def top_n_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, numbered from 1 in column ``name``.

    Each task emits at most ``limit`` rows.
    """
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    block_size: int | None = STEPS_PER_BLOCK,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the key's rows with a lower ``step``.

    The sum is 0 if there are no such rows. ``step`` is an event sequence number, as produced by
    ``with_row_number``. Each key is split into blocks of ``block_size`` steps that are summed
    independently. Pass None to avoid the extra shuffles if no key is large.
    """

    def add(*partials: Column) -> Column:
        return sum(F.coalesce(partial, F.lit(0)) for partial in partials)

    return _with_preceding_aggregate(df, keys, F.sum, add, value, name, block_size)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    block_size: int | None = STEPS_PER_BLOCK,
) -> DataFrame:
    """Like ``with_preceding_sum``, but add the maximum preceding ``value``, or null if none."""

    def greatest(*partials: Column) -> Column:
        return F.array_max(F.array(*partials))

    return _with_preceding_aggregate(df, keys, F.max, greatest, value, name, block_size)


def _with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    combine_func: Callable[..., Column],
    value: Column,
    name: str,
    block_size: int | None,
) -> DataFrame:
    def aggregate_preceding(
        column: Column, partition_keys: Sequence[str], order: str
    ) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(order)
        return agg_func(column).over(window.rangeBetween(Window.unboundedPreceding, -1))

    if block_size is None:
        return df.withColumn(
            name, combine_func(aggregate_preceding(value, keys, "step"))
        )
    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", F.floor(F.col("step") / block_size))
    totals_df = blocked_df.groupBy(*block_keys).agg(agg_func(value).alias("_total"))
    prefix_df = totals_df.select(
        *block_keys,
        aggregate_preceding(F.col("_total"), keys, "_block").alias("_carried"),
    )
    running_value = combine_func(
        F.col("_carried"), aggregate_preceding(value, block_keys, "step")
    )
    joined_df = join_null_safe(
        blocked_df, prefix_df.dropna(subset="_carried"), block_keys, "left"
    )
    return joined_df.select(*df.columns, running_value.alias(name))
