"""Seeded, exact-size sampling that is independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropledger.operators.lookup import LookupTable

SEED = 42

# At this resolution, each hash bucket holds about 1% as many rows as all lower buckets combined.
_BUCKETS_PER_DOUBLING = 64


def draw(id_columns: Sequence[str], seed: int) -> Column:
    """Return a seeded 64-bit hash of ``id_columns``. Distinct bigint IDs never collide."""
    return F.xxhash64(F.lit(seed), *id_columns)


def is_sampled(id_columns: Sequence[str], fraction: float, seed: int = SEED) -> Column:
    """Return a predicate that is true for a pseudo-random ``fraction`` of all IDs."""
    return _hash_to_unit_interval(draw(id_columns, seed)) < fraction


def sample_per_group(
    df: DataFrame,
    group_column: str,
    id_column: str,
    sample_size_func: Callable[[Column], Column],
    seed: int = SEED,
) -> DataFrame:
    """Sample uniformly without replacement from each non-null group of ``group_column``.

    ``sample_size_func`` maps a group's row count to its sample size; smaller groups are kept in
    full. The rows with the lowest hashes are selected. A histogram locates the bucket containing
    the cutoff hash, and only that bucket is sorted: about 1% of the sample, for any group size.
    """
    hashed_df = df.withColumn("_draw", draw([id_column], seed))
    log_hash = F.log2(_hash_to_unit_interval(F.col("_draw")) + 2.0**-64)
    bucketed_df = hashed_df.select(
        group_column, "_draw", F.floor(log_hash * _BUCKETS_PER_DOUBLING).alias("_range")
    )

    window = Window.partitionBy(group_column)
    group_size = F.sum("count").over(window)
    preceding_count = F.sum("count").over(window.orderBy("_range")) - F.col("count")
    cutoff_buckets = LookupTable.derived(
        bucketed_df.groupBy(group_column, "_range")
        .count()
        .withColumn(
            "_wanted",
            F.least(sample_size_func(group_size), group_size) - preceding_count,
        )
        .filter(F.col("_wanted").between(1, F.col("count")))
    )
    cutoff_hashes = LookupTable.derived(
        cutoff_buckets.join(bucketed_df, [group_column, "_range"], identity=["_draw"])
        .withColumn("_place", F.row_number().over(window.orderBy("_draw")))
        .filter(F.col("_place") == F.col("_wanted"))
        .select(group_column, F.col("_draw").alias("_last_draw"))
    )
    sampled_df = cutoff_hashes.join(
        hashed_df, [group_column], identity=[id_column]
    ).filter("_draw <= _last_draw")
    return sampled_df.select(*df.columns)


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return hash_value / 2.0**64 + 0.5
