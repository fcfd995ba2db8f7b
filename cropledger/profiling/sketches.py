"""Approximate summaries that scan once and shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.operators.lookup import LookupTable
from cropledger.profiling.outliers import FENCE_COLUMNS, with_fences, is_within_fences
from cropledger.profiling.summaries import TAIL_PERMILLES, select_commodity_prices
from cropledger.schemas import NAME_COLUMNS, RECORD_ID

# Theta sketches with 2**14 entries are exact up to that cardinality, with about 0.8% error above it.
_LOG2_SKETCH_ENTRIES = 14

# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def estimate_coverage(reports_df: DataFrame) -> DataFrame:
    """Estimate distinct markets, commodities, varieties and series per year and overall (period 'all')."""
    key_hashes = {
        "markets": _hash_unless_null("market"),
        "commodities": _hash_unless_null("commodity"),
        "varieties": _hash_unless_null("variety"),
        # xxhash64 skips nulls, so add null flags to distinguish ('a', null) from (null, 'a').
        "series": F.xxhash64(*NAME_COLUMNS, *map(F.isnull, NAME_COLUMNS)),
    }
    sketches = (
        F.theta_sketch_agg(key_hash, _LOG2_SKETCH_ENTRIES).alias(name)
        for name, key_hash in key_hashes.items()
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _LOG2_SKETCH_ENTRIES)).alias(
            name
        )
        for name in key_hashes
    )
    return (
        reports_df.filter(F.col("arrival_date").isNotNull())
        .groupBy(F.year("arrival_date").alias("year"))
        .agg(F.count("*").alias("records"), *sketches)
        .withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("period")
        .agg(F.sum("records").alias("records"), *estimates)
    )


def estimate_quantiles(reports_df: DataFrame) -> DataFrame:
    """Estimate each commodity's modal price quantiles at ``TAIL_PERMILLES``."""
    quantiles_df = _approx_commodity_quantiles(
        reports_df, [permille / 1000 for permille in TAIL_PERMILLES]
    )
    return (
        quantiles_df.withColumn("permille", F.lit(list(TAIL_PERMILLES)))
        .select("commodity", "records", F.inline(F.arrays_zip("permille", "price")))
        .select("commodity", "permille", "records", "price")
    )


def estimate_fences(reports_df: DataFrame) -> DataFrame:
    """Compute fences from approximate quartiles, with an exact count of the prices within them."""
    quartiles_df = _approx_commodity_quantiles(reports_df, [0.25, 0.75]).select(
        "commodity",
        "records",
        F.col("price")[0].alias("q1"),
        F.col("price")[1].alias("q3"),
    )
    return (
        LookupTable.derived(with_fences(quartiles_df))
        .join(reports_df, ["commodity"], identity=RECORD_ID)
        .groupBy(*FENCE_COLUMNS)
        .agg(F.count_if(is_within_fences()).alias("kept_records"))
    )


def _approx_commodity_quantiles(
    reports_df: DataFrame, probabilities: list[float]
) -> DataFrame:
    quantiles = F.percentile_approx("modal_price", probabilities, _RANK_ACCURACY)
    by_commodity = select_commodity_prices(reports_df).groupBy("commodity")
    return by_commodity.agg(F.count("*").alias("records"), quantiles.alias("price"))


def _hash_unless_null(column: str) -> Column:
    """Hash non-null values so that empty strings, which sketches ignore, are still counted."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))
