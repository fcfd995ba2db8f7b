"""Structured Streaming jobs that process an input table incrementally as files arrive.

Each job processes all available files and returns the current state of its output table. When
restarted with the same ``out_dir``, it resumes from its checkpoint and reads only new files. If
``every`` is set to a trigger interval such as '1 minute', the job keeps running instead.
Reports can arrive over a year late and must still be included, so no stream sets a watermark.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.cleaning import rules
from cropledger.evaluation import reports
from cropledger.features.splits import LAST_TRAINING_YEAR, up_to_year
from cropledger.functions.accuracy import hit_counts
from cropledger.functions.dates import year_month
from cropledger.history import monthly
from cropledger.marketplace import forms
from cropledger.marketplace.calls import ARRIVAL_ORDER, matches_endpoint
from cropledger.marketplace.ledger import MarketplaceWriter
from cropledger.models.jobs import load_predictor
from cropledger.operators.columns import alias_columns
from cropledger.operators.keyed import last_per_key
from cropledger.operators.lookup import LookupTable
from cropledger.profiling import outliers
from cropledger.schemas import PRICE_COLUMNS, REPORT_FIELDS, REQUEST_ID
from cropledger.sources.scratch import materialize
from cropledger.sources.store import Store
from cropledger.sources.tables import read_price_records, read_table, stream_table
from cropledger.streaming import farmers
from cropledger.streaming.runner import deduplicate_stream, run_stream


def stream_clean_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Clean incoming reports, deduplicate them across input files and append the new ones."""
    valid_df = rules.valid_reports(
        stream_table(spark, data_dir, "raw_prices").select(*REPORT_FIELDS)
    )
    store = Store(spark, out_dir)
    append_batch = partial(store.append, "clean_reports")
    run_stream(
        deduplicate_stream(valid_df, REPORT_FIELDS),
        store,
        "clean_reports",
        append_batch,
        every,
    )
    return store.read("clean_reports")


def stream_cleaning_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain per-file counts of the rows that violate each cleaning rule."""
    counters = rules.fault_counters(F.lit(1)) | {
        "valid_rows": F.count_if(F.isnull("fault"))
    }
    classified_df = rules.classify(stream_table(spark, data_dir, "raw_prices"))
    file_counts_df = classified_df.groupBy("source_file").agg(*alias_columns(counters))
    return _upsert(
        file_counts_df, Store(spark, out_dir), "file_counters", ["source_file"], every
    )


def stream_monthly_averages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain the monthly average price per market and commodity."""
    monthly_df = monthly.aggregate_series_by_month(
        stream_table(spark, data_dir, "price_records")
    ).select(
        *monthly.SERIES_KEYS,
        *monthly.calendar_month(),
        "records",
        monthly.monthly_avg().alias("monthly_avg"),
    )
    keys = [*monthly.SERIES_KEYS, "year", "month"]
    return _upsert(monthly_df, Store(spark, out_dir), "monthly_averages", keys, every)


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    last_training_year: int = LAST_TRAINING_YEAR,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert for each report after the training period priced outside the outlier fences.

    The fences are computed from the training years on the first run and stay fixed afterwards.
    """
    store = Store(spark, out_dir)
    in_training_period = up_to_year(last_training_year)
    if "alert_fences" not in store:
        training_df = read_price_records(spark, data_dir).filter(in_training_period)
        store.replace("alert_fences", outliers.compute_fences(training_df))
    post_training_df = stream_table(spark, data_dir, "price_records").filter(
        ~in_training_period
    )
    fences = LookupTable.stored(store.read("alert_fences"))

    def append_alerts(batch_df: DataFrame) -> None:
        store.append("outlier_alerts", outliers.build_outlier_alerts(batch_df, fences))

    run_stream(post_training_df, store, "outlier_alerts", append_alerts, every)
    return store.read("outlier_alerts")


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest price per market and commodity, for markets in the markets table."""
    keys = ["market_id", "commodity"]
    value_columns = ["price_id", "price_date", *PRICE_COLUMNS]
    prices_df = stream_table(spark, data_dir, "market_prices").select(
        *keys, *value_columns
    )
    latest_df = last_per_key(
        prices_df.dropna(subset=[*keys, "price_date"]), keys, ["price_date", "price_id"]
    )
    store = Store(spark, out_dir)

    def upsert_prices(batch_df: DataFrame) -> None:
        enriched_df = materialize(batch_df).join(
            read_table(spark, data_dir, "markets"), "market_id"
        )
        store.upsert(
            "price_board",
            enriched_df.select(*keys, "market_name", *value_columns),
            keys,
        )

    run_stream(latest_df, store, "price_board", upsert_prices, every)
    return store.read("price_board")


def stream_farmer_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Apply farmer updates, handling out-of-order and duplicate requests, and write rejections."""
    requests_df = stream_table(spark, data_dir, "api_requests").filter(
        matches_endpoint("update_farmer")
    )
    deduplicated_df = deduplicate_stream(
        requests_df.select(*ARRIVAL_ORDER, "farmer_id", "body"), REQUEST_ID
    )
    validated_df = forms.validate(deduplicated_df, forms.FARMER_FORM)
    writer = MarketplaceWriter(spark, data_dir, out_dir)

    def apply_updates(batch_df: DataFrame) -> None:
        farmers.apply_batch(batch_df, writer)

    run_stream(validated_df, writer.store, "farmer_changes", apply_updates, every)
    return farmers.get_current_farmers(writer)


def stream_model_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly error metrics per model as actual prices arrive."""
    errors_df = reports.with_errors(stream_table(spark, data_dir, "forecast_log"))
    mae, rmse, _ = reports.metric_aggregates()
    hit_columns = alias_columns(hit_counts(F.col("absolute_error")))
    monthly_df = (
        errors_df.filter(F.col("arrival_date").isNotNull())
        .groupBy("model_name", year_month("arrival_date").alias("year_month"))
        .agg(F.count("*").alias("records"), mae, rmse, *hit_columns)
    )
    keys = ["model_name", "year_month"]
    return _upsert(monthly_df, Store(spark, out_dir), "monthly_errors", keys, every)


def stream_predict_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate price prediction requests and write one response per request.

    ``model_dir`` is the output directory of train_final_model. If omitted, the first run trains a
    model and saves it in ``out_dir``.
    """
    store = Store(spark, out_dir)
    predictor = load_predictor(store, data_dir, model_dir)
    requests_df = deduplicate_stream(
        stream_table(spark, data_dir, "prediction_requests"), REQUEST_ID
    )

    def append_predictions(batch_df: DataFrame) -> None:
        store.append("price_answers", predictor.answer(materialize(batch_df)))

    run_stream(requests_df, store, "price_answers", append_predictions, every)
    return store.read("price_answers")


def _upsert(
    stream_df: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    every: str | None,
) -> DataFrame:
    run_stream(
        stream_df,
        store,
        table,
        lambda batch_df: store.upsert(table, batch_df, keys),
        every,
    )
    return store.read(table)
