"""Broadcast and salted joins between a large, skewed table and a lookup table with unique keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.functions.literals import constant_array
from cropledger.operators.keyed import join_null_safe
from cropledger.operators.parallel import estimate_size_bytes
from cropledger.sources.scratch import materialize_with_metrics

# Maximum uncompressed size of a broadcast table, and the config key that overrides it.
BROADCAST_LIMIT_BYTES = 64 * 2**20
BROADCAST_LIMIT_SETTING = "spark.cropledger.broadcastLimitBytes"

# Keys are counted in hash buckets, so skew detection needs only one column-pruned scan.
_BUCKETS_PER_PARTITION, _MAX_BUCKETS = 8, 2**17


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row of numeric, date and string columns."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return F.octet_length(F.concat_ws("", *string_columns)).cast("bigint") + 16 * len(
        df.columns
    )


@dataclass(frozen=True)
class LookupTable:
    """A lookup table that uses a broadcast join if known to be small, otherwise a salted join."""

    table: DataFrame
    is_small: bool

    @classmethod
    def derived(cls, df: DataFrame) -> LookupTable:
        """Materialize a DataFrame as a lookup table, measuring its size during the write."""
        table, metrics = materialize_with_metrics(
            df, size=F.sum(estimate_row_bytes(df))
        )
        return cls.measured(table, metrics["size"] or 0)

    @classmethod
    def measured(cls, table: DataFrame, size_bytes: int) -> LookupTable:
        """Wrap a table of known size, given as the sum of ``estimate_row_bytes`` over its rows."""
        limit = int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES)
            )
        )
        return (
            cls(F.broadcast(table), True)
            if size_bytes <= limit
            else cls(table.hint("merge"), False)
        )

    @classmethod
    def stored(cls, table: DataFrame) -> LookupTable:
        """Wrap a file-backed table, which Spark broadcasts automatically if it is small enough."""
        threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
        return cls(table, estimate_size_bytes(table) <= threshold)

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        identity: Sequence[str],
        null_safe: bool = False,
        key_source: DataFrame | None = None,
        key_weight: str | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table. Supports inner, left, left_semi and left_anti joins.

        If a shuffle is needed, hot keys are salted with a hash of the ``identity`` columns, and
        the matching lookup row is replicated for each salt value. This at most doubles the lookup
        table. ``key_source`` is an optional, cheaper DataFrame to count key frequencies from;
        if it is pre-aggregated, ``key_weight`` names its count column.
        """
        join_func = join_null_safe if null_safe else DataFrame.join
        if self.is_small:
            return join_func(rows, self.table, list(keys), how)
        num_salts = _salt_count(
            rows if key_source is None else key_source, keys, key_weight
        )
        salted_df = rows.withColumn("_salt", F.pmod(F.hash(*identity), num_salts))
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_func(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _salt_count(
    rows: DataFrame, keys: Sequence[str], weight_column: str | None
) -> Column:
    """Return each key's salt count: its bucket's size over the mean bucket size, at least 1."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(_BUCKETS_PER_PARTITION * num_partitions, _MAX_BUCKETS)
    # Cast to string so equal keys hash identically even if the two sides use different type widths.
    bucket = F.pmod(
        F.xxhash64(*(F.col(key).cast("string") for key in keys)), num_buckets
    ).cast("int")
    bucket_sizes = dict(
        rows.groupBy(bucket).agg(F.sum(weight_column or F.lit(1))).collect()
    )
    total_rows = max(1, sum(bucket_sizes.values()))
    salt_counts = (
        max(1, bucket_sizes.get(i, 0) * num_buckets // total_rows)
        for i in range(num_buckets)
    )
    return constant_array(salt_counts, "int")[bucket]
