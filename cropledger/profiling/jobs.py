"""Jobs that profile the price archive and remove its outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropledger.profiling import outliers, sketches, summaries
from cropledger.sources.store import Store
from cropledger.sources.tables import read_price_records


def coverage_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the archive's size, location and commodity coverage, and date and price ranges.

    Also writes the record count per year.
    """
    prices_df = read_price_records(spark, data_dir)
    store = Store(spark, out_dir)
    store.replace_all(
        coverage=summaries.coverage(prices_df),
        records_by_year=summaries.records_by_year(prices_df),
    )
    return store.read("coverage")


def records_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price records per calendar year."""
    return summaries.records_by_year(read_price_records(spark, data_dir))


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every location and product name in the archive, with its record count and date range.

    Names with low counts help identify misspellings.
    """
    return summaries.summarize_distinct_names(read_price_records(spark, data_dir))


def price_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the minimum, maximum and modal prices with exact quartiles."""
    return summaries.describe_prices(read_price_records(spark, data_dir))


def commodity_price_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top: int = 30
) -> DataFrame:
    """Write each commodity's price statistics as CSV, sorted by maximum price descending.

    Unit errors tend to rank highest, so the first ``top`` rows are also written separately.
    """
    stats_df = summaries.compute_commodity_stats(read_price_records(spark, data_dir))
    store = Store(spark, out_dir)
    with store.commit():
        store.replace("commodity_price_statistics", stats_df.orderBy("max_rank"), "csv")
        store.replace("top_commodities", stats_df.orderBy("max_rank").limit(top), "csv")
    return stats_df


def price_outlier_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    low_examples: int = 20,
    high_examples: int = 30,
) -> DataFrame:
    """Summarize the modal price distribution, including its tails, and write example outliers."""
    prices_df = read_price_records(spark, data_dir)
    store = Store(spark, out_dir)
    store.replace_all(
        price_distribution=summaries.describe_tails(prices_df),
        low_price_examples=outliers.get_first_low_prices(prices_df, low_examples),
        high_price_examples=outliers.get_highest_prices(prices_df, high_examples),
    )
    return store.read("price_distribution")


def extreme_price_records(
    spark: SparkSession, data_dir: str, *, top: int = 50
) -> DataFrame:
    """List the ``top`` highest-priced records among those with implausibly high prices."""
    return outliers.get_highest_prices(read_price_records(spark, data_dir), top)


def suspicious_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all records with implausibly low or high prices for manual review."""
    return outliers.find_suspicious_prices(read_price_records(spark, data_dir))


def commodity_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's IQR fences (accepted price range) from exact quartiles."""
    return outliers.build_fence_report(read_price_records(spark, data_dir))


def filter_price_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the model-ready table of valid records priced within their commodity's IQR fences."""
    prices_df = read_price_records(spark, data_dir)
    store = Store(spark, out_dir)
    with store.commit():
        written_df = store.replace(
            "model_ready_prices", outliers.drop_outliers(prices_df)
        )
        store.report_removed("model_ready_prices", prices_df.count())
    return written_df


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct markets, commodities, varieties and series, per year and overall."""
    return sketches.estimate_coverage(read_price_records(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nine price quantiles per commodity in a single scan."""
    return sketches.estimate_quantiles(read_price_records(spark, data_dir))


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles and count retained records per commodity."""
    return sketches.estimate_fences(read_price_records(spark, data_dir))
