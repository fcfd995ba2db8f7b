"""Accuracy reports over any table with ``actual_price`` and ``predicted_price``.

Each report takes ``scored_df``, the output of ``with_errors``, and groups it by ``keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.features.splits import in_split
from cropledger.functions.accuracy import (
    METRICS,
    hit_counts,
    percent,
    regression_metrics,
)
from cropledger.functions.prices import MAX_NORMAL_PRICE
from cropledger.operators.columns import alias_columns
from cropledger.operators.keyed import join_summaries
from cropledger.operators.lookup import LookupTable
from cropledger.operators.ordering import with_row_number
from cropledger.operators.quantiles import Distribution
from cropledger.sources.scratch import materialize

# Inclusive upper bounds of the actual price bands.
PRICE_BANDS = (1000, 5000, 10_000, 25_000, 100_000)


def with_errors(predictions_df: DataFrame) -> DataFrame:
    """Filter to scorable rows and add ``absolute_error`` and ``percentage_error``."""
    actual = F.col("actual_price")
    predicted = F.col("predicted_price")
    error = F.abs(actual - predicted)
    return predictions_df.filter((actual > 0) & predicted.isNotNull()).withColumns(
        {"absolute_error": error, "percentage_error": error / actual * 100}
    )


def metric_aggregates(
    condition: Column | None = None, prefix: str = ""
) -> list[Column]:
    """Return MAE, RMSE and R2 aggregates over the scored rows matching ``condition``."""
    return regression_metrics(
        F.col("actual_price"), F.col("absolute_error"), condition, prefix
    )


def is_normal_price() -> Column:
    """Check that the actual price is not an outlier. Unit mistakes would dominate squared error."""
    return F.col("actual_price") <= MAX_NORMAL_PRICE


def hits(condition: Column) -> list[Column]:
    """Return hit count and rate aggregates per error threshold for rows matching ``condition``."""
    counts = hit_counts(F.when(condition, F.col("absolute_error")))
    rates = {
        name: percent(count, F.count_if(condition)) for name, count in counts.items()
    }
    return alias_columns(
        rates | {f"records_{name}": count for name, count in counts.items()}
    )


def robust_summary(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute overall metrics, plus metrics, median error and hit rates excluding outliers."""
    metrics_df = scored_df.groupBy(*keys).agg(
        *metric_aggregates(prefix="overall_"),
        *metric_aggregates(is_normal_price(), "normal_"),
        *hits(is_normal_price()),
    )
    median_df = _median_error(
        scored_df.filter(is_normal_price()), keys, "normal_median_error"
    )
    return join_summaries(metrics_df, median_df, keys)


def error_summary(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean, median and maximum absolute error and the mean percentage error."""
    metrics_df = scored_df.groupBy(*keys).agg(
        F.count("*").alias("records"),
        F.avg("absolute_error").alias("mean_error"),
        F.max("absolute_error").alias("max_error"),
        F.avg("percentage_error").alias("mean_percentage_error"),
    )
    return join_summaries(
        metrics_df, _median_error(scored_df, keys, "median_error"), keys
    ).select(
        *keys,
        "records",
        "mean_error",
        "median_error",
        "max_error",
        "mean_percentage_error",
    )


def band_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute regression metrics for each non-empty actual price band."""
    actual = F.col("actual_price")
    band = F.coalesce(*(F.when(actual <= upper, upper) for upper in PRICE_BANDS))
    by_band = scored_df.filter(actual <= PRICE_BANDS[-1]).groupBy(
        *keys, band.alias("band_upper")
    )
    return by_band.agg(F.count("*").alias("records"), *metric_aggregates())


def commodity_errors(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean actual price, mean predicted price and MAE per non-null commodity."""
    non_null_df = scored_df.filter(F.col("commodity").isNotNull())
    return non_null_df.groupBy(*keys, "commodity").agg(
        F.count("*").alias("records"),
        F.avg("actual_price").alias("actual_avg"),
        F.avg("predicted_price").alias("predicted_avg"),
        F.avg("absolute_error").alias("mae"),
    )


def rank_commodities(errors_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``best_rank`` and ``worst_rank`` by MAE, rounded so float noise cannot break ties."""
    mae = F.round("mae", 6)
    for name, order in (("best_rank", mae.asc()), ("worst_rank", mae.desc())):
        errors_df = with_row_number(errors_df, keys, [order, "commodity"], name)
        errors_df = errors_df.withColumn(name, F.col(name).cast("int"))
    return errors_df


def rank_models(scored_df: DataFrame) -> DataFrame:
    """Rank models by validation MAE. Test metrics are reported only for the best model."""
    is_validation = in_split("validation")
    metrics_df = scored_df.groupBy("model_name").agg(
        F.count_if(is_validation).alias("records"),
        *metric_aggregates(is_validation),
        *metric_aggregates(in_split("test"), "test_"),
    )
    ranked_df = with_row_number(
        metrics_df.filter("records > 0"), [], ["mae", "model_name"], "mae_rank"
    )
    rank = F.col("mae_rank").cast("int")
    test_metrics = {
        f"test_{name}": F.when(rank == 1, F.col(f"test_{name}")) for name in METRICS
    }
    return ranked_df.select(
        "model_name", "records", *METRICS, rank, *alias_columns(test_metrics)
    )


def error_histogram(
    scored_df: DataFrame, keys: Sequence[str], num_bins: int
) -> DataFrame:
    """Build equal-width histograms of absolute error for the 'all' and 'normal' price scopes."""
    group_keys = [*keys, "scope"]
    scopes = F.when(is_normal_price(), F.lit(["all", "normal"])).otherwise(
        F.lit(["all"])
    )
    errors_df = scored_df.select(
        *keys, F.explode(scopes).alias("scope"), "absolute_error"
    )

    min_error = F.min("absolute_error")
    max_error = F.max("absolute_error")
    padding = F.when(min_error == max_error, 0.5).otherwise(0.0)
    ranges_df = errors_df.groupBy(*group_keys).agg(
        (min_error - padding).alias("low"), (max_error + padding).alias("high")
    )
    low = F.col("low")
    width = F.col("high") - F.col("low")
    bin_no = F.least(
        F.lit(num_bins - 1), F.floor(num_bins * (F.col("absolute_error") - low) / width)
    )
    ranges_df = materialize(ranges_df)
    binned_df = (
        LookupTable.stored(ranges_df)
        .join(errors_df, group_keys, identity=["absolute_error"])
        .select(
            *ranges_df.columns,
            bin_no.cast("int").alias("bin_no"),
            F.lit(1).alias("records"),
        )
    )
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    empty_bins_df = ranges_df.select(
        "*", all_bins.alias("bin_no"), F.lit(0).alias("records")
    )
    by_bin = binned_df.unionByName(empty_bins_df).groupBy(*ranges_df.columns, "bin_no")
    return by_bin.agg(F.sum("records").alias("records")).select(
        *group_keys,
        "bin_no",
        (low + F.col("bin_no") * width / num_bins).alias("bin_low"),
        (low + (F.col("bin_no") + 1) * width / num_bins).alias("bin_high"),
        "records",
    )


def _median_error(
    scored_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    return (
        Distribution(scored_df, keys, "absolute_error")
        .quantiles({output_col: 0.5})
        .select(*keys, output_col)
    )
