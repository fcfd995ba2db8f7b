"""Jobs that build monthly price series and historical features.

They read the archive by default, or a ``table`` derived from it, such as model_ready_prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.features import splits
from cropledger.features.splits import LAST_TRAINING_YEAR
from cropledger.history import monthly
from cropledger.history.refresh import MonthlyHistory, timestamp_literal
from cropledger.profiling.outliers import drop_outliers
from cropledger.sources.store import Store
from cropledger.sources.tables import ARCHIVE_TABLE, read_price_records, read_table


def monthly_price_averages(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE_TABLE
) -> DataFrame:
    """Average the modal price per month by market-commodity, state-commodity, commodity and market."""
    return monthly.averages_by_grain(read_price_records(spark, data_dir, table))


def market_commodity_history(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE_TABLE
) -> DataFrame:
    """Compute monthly average prices, gaps and lagged averages for each market and commodity."""
    return monthly.build_series_history(read_price_records(spark, data_dir, table))


def build_historical_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = ARCHIVE_TABLE,
) -> DataFrame:
    """Write the monthly panel of six lagged features in chronological order."""
    panel_df = monthly.build_feature_panel(read_price_records(spark, data_dir, table))
    return save_panel(panel_df, Store(spark, out_dir))


def prices_with_history(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE_TABLE
) -> DataFrame:
    """Join the six historical features to the price reports, for use in training."""
    enriched_df = monthly.with_history(read_price_records(spark, data_dir, table))
    return enriched_df.select("record_id", "modal_price", *monthly.HISTORY_FEATURES)


def refresh_monthly_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    initial_load_before: str = "2026-07-01",
) -> DataFrame:
    """Merge newly loaded reports, including late-arriving ones, into the stored monthly history.

    If no history exists, it is first built from the reports loaded before ``initial_load_before``.
    """
    records_df = read_table(spark, data_dir, "price_records")
    history = MonthlyHistory(Store(spark, out_dir))
    if not history.exists():
        history.merge(
            records_df.filter(
                F.col("loaded_at") < timestamp_literal(initial_load_before)
            )
        )
    history.merge_new_files(records_df)
    return history.read()


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Backtest each historical average as a standalone forecast, giving a baseline for models."""
    inliers_df = drop_outliers(read_price_records(spark, data_dir, table))
    modelling_df = splits.modelling_rows(inliers_df, last_training_year)
    holdout_df = monthly.with_history(modelling_df).filter(
        ~splits.up_to_year(last_training_year)
    )
    return monthly.backtest(holdout_df)


def save_panel(panel_df: DataFrame, store: Store) -> DataFrame:
    """Write the monthly panel in chronological order and report its row count."""
    # Including the series keys in the sort lets a single month span several partitions.
    sorted_df = panel_df.orderBy("year", "month", *monthly.SERIES_KEYS)
    with store.commit():
        written_df = store.replace("historical_features", sorted_df)
        store.report(
            "historical_features", {"rows": store.rows_written("historical_features")}
        )
    return written_df
