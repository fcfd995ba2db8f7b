"""Exact quantiles without collecting a large group in a single task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module counts
the values first. If many distinct values remain, it locates the target positions with successively
finer histograms, so only bucket totals and the few buckets containing those positions are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropledger.operators.lookup import LookupTable
from cropledger.sources.scratch import materialize_with_metrics

# With at most this many distinct values in total, every group is small enough to sort directly.
DIRECT_SORT_LIMIT = 250_000

# Buckets per power of two at each level. For any input, about four million is an upper bound on the
# coarse buckets per group, the fine buckets per coarse one, and the distinct doubles per fine one.
_LEVELS = {"_coarse": 2**10, "_fine": 2**32}

# Offset that makes the base-2 logarithm of every positive double positive.
_LOG_OFFSET = 1075

_SIDES = ("floor", "ceil")


class Distribution:
    """The frequency distribution of a column's non-null values, per key.

    ``counts`` is a materialized table of each key's distinct ``value`` and row count (``weight``).
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], column: str):
        values_df = rows.select(*keys, F.col(column).alias("value")).filter(
            "value IS NOT NULL"
        )
        self.keys = list(keys)
        self.counts, metrics = materialize_with_metrics(
            values_df.groupBy(*keys, "value").agg(F.count("*").alias("weight")),
            size=F.count("*"),
        )
        self._levels = list(_LEVELS) if metrics["size"] > DIRECT_SORT_LIMIT else []

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return ``records``, ``mean`` and one quantile column per named probability, per key.

        Quantile p interpolates linearly at position p * (records - 1) of the sorted values.
        """
        positions = {
            name: f"(records - 1) * {float(p)!r}D" for name, p in probabilities.items()
        }
        contains_target = " OR ".join(
            _contains_position_sql(f"{side}({pos})")
            for pos in positions.values()
            for side in _SIDES
        )

        def find_target_buckets(
            buckets_df: DataFrame, parent_keys: list[str], level: str
        ) -> DataFrame:
            """Return the buckets that contain a target position, with their start positions."""
            window = Window.partitionBy(*parent_keys)
            if parent_keys == self.keys:
                record_count = F.sum("weight").over(window)
                mean = F.sum("total").over(window) / record_count
                buckets_df = buckets_df.withColumns(
                    {"records": record_count, "mean": mean, "start": F.lit(0)}
                )
            preceding_count = F.sum("weight").over(window.orderBy(level)) - F.col(
                "weight"
            )
            return buckets_df.withColumn(
                "start", F.col("start") + preceding_count
            ).filter(contains_target)

        value, group_keys = F.col("value"), self.keys
        signed_log = F.signum(value) * F.coalesce(
            F.log2(F.abs(value)) + _LOG_OFFSET, F.lit(0)
        )
        candidates_df = self.counts.withColumn("total", value * F.col("weight"))
        for level in self._levels:
            candidates_df = candidates_df.withColumn(
                level, F.floor(signed_log * _LEVELS[level])
            )
            stat_columns = [
                name
                for name in ("records", "mean", "start")
                if name in candidates_df.columns
            ]
            buckets_df = candidates_df.groupBy(*group_keys, level, *stat_columns).agg(
                F.sum("weight").alias("weight"), F.sum("total").alias("total")
            )
            bucket_lookup = LookupTable.derived(
                find_target_buckets(buckets_df, group_keys, level).drop(
                    "weight", "total"
                )
            )
            group_keys = [*group_keys, level]
            candidates_df = bucket_lookup.join(
                candidates_df.drop(*stat_columns),
                group_keys,
                identity=["value"],
                null_safe=True,
            )

        return (
            find_target_buckets(candidates_df, group_keys, "value")
            .groupBy(*self.keys)
            .agg(
                F.coalesce(F.max("records"), F.lit(0)).alias("records"),
                F.max("mean").alias("mean"),
                *(
                    _interpolate(position).alias(name)
                    for name, position in positions.items()
                ),
            )
        )


def _contains_position_sql(position: str) -> str:
    return f"(start <= {position} AND {position} < start + weight)"


def _interpolate(position: str) -> Column:
    lower, upper = (
        f"max(value) FILTER (WHERE {_contains_position_sql(f'{side}({position})')})"
        for side in _SIDES
    )
    return F.expr(f"{lower} + max({position} % 1) * ({upper} - {lower})")
