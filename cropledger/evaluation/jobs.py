"""Jobs that evaluate logged forecasts against actual prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.evaluation import exports, reports
from cropledger.features.splits import LAST_TRAINING_YEAR, split_name
from cropledger.operators.sampling import SEED, sample_per_group
from cropledger.sources.scratch import materialize
from cropledger.sources.store import Store
from cropledger.sources.tables import load_table, read_table

_PER_MODEL = ["model_name"]


def prediction_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the absolute and percentage error of every forecast that can be evaluated."""
    return Store(spark, out_dir).replace(
        "prediction_errors", _read_scored_forecasts(spark, data_dir)
    )


def robust_evaluation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each model's accuracy with and without high outliers in the actual price.

    Also writes the scored rows, the hit counts and the accuracy per price band.
    """
    store = Store(spark, out_dir)
    with store.commit():
        scored_df = store.replace(
            "prediction_errors", _read_scored_forecasts(spark, data_dir)
        )
        summary_df = materialize(reports.robust_summary(scored_df, _PER_MODEL))
        count_cols = [
            name for name in summary_df.columns if name.startswith("records_")
        ]
        store.replace_all(
            evaluation_summary=summary_df.drop(*count_cols).unpivot(
                _PER_MODEL, None, "metric", "value"
            ),
            hit_counts=summary_df.select(*_PER_MODEL, *count_cols),
            price_band_metrics=reports.band_metrics(scored_df, _PER_MODEL),
        )
    return store.read("evaluation_summary")


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Rank the models by validation error and write the best model's test accuracy."""
    scored_df = _read_scored_forecasts(spark, data_dir).withColumn(
        "split", split_name(last_training_year)
    )
    return Store(spark, out_dir).replace(
        "model_comparison", reports.rank_models(scored_df)
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's mean, median, maximum and relative error."""
    return reports.error_summary(_read_scored_forecasts(spark, data_dir), _PER_MODEL)


def price_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics per price band."""
    return reports.band_metrics(_read_scored_forecasts(spark, data_dir), _PER_MODEL)


def commodity_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Write each model's error per commodity, plus tables of its ``top`` best and worst."""
    errors_df = reports.commodity_errors(
        _read_scored_forecasts(spark, data_dir), _PER_MODEL
    )
    ranked_df = reports.rank_commodities(errors_df, _PER_MODEL)
    store = Store(spark, out_dir)
    with store.commit():
        performance_df = store.replace(
            "commodity_performance", ranked_df.orderBy("mae", "commodity")
        )
        store.replace_all(
            best_commodities=performance_df.filter(F.col("best_rank") <= top),
            worst_commodities=performance_df.filter(F.col("worst_rank") <= top),
        )
    return performance_df


def error_histogram(spark: SparkSession, data_dir: str, *, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of each model's absolute errors for plotting."""
    return reports.error_histogram(
        _read_scored_forecasts(spark, data_dir), _PER_MODEL, bins
    )


def plot_sample(
    spark: SparkSession, data_dir: str, *, points: int = 5000, seed: int = SEED
) -> DataFrame:
    """Sample up to ``points`` forecasts per model for an actual-versus-predicted plot."""
    forecasts_df = _read_scored_forecasts(spark, data_dir).select(
        "forecast_id", "model_name", "actual_price", "predicted_price"
    )
    return sample_per_group(
        forecasts_df, "model_name", "forecast_id", lambda _: F.lit(points), seed
    )


def export_evaluation_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tables: str | None = None,
) -> DataFrame:
    """Export the scored forecasts and three reports as CSV, and return their control totals.

    ``tables`` is a comma-separated list of tables in ``data_dir`` to export instead, for example
    'predictions,metrics' from a training job's output folder.
    """
    if tables:
        export_tables = {
            name: load_table(spark, data_dir, name) for name in tables.split(",")
        }
    else:
        performance_df = commodity_performance(spark, data_dir)
        export_tables = {
            "prediction_errors": _read_scored_forecasts(spark, data_dir),
            "robust_evaluation": robust_evaluation(spark, data_dir),
            "commodity_performance": performance_df.orderBy(
                "mae", "commodity", *_PER_MODEL
            ),
            "model_comparison": model_comparison(spark, data_dir),
        }
    return exports.export_csv(export_tables, Store(spark, out_dir))


def _read_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.with_errors(read_table(spark, data_dir, "forecast_log"))
