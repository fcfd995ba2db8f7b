"""Tests for streaming jobs with restarts between input batches and out-of-order rows."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cropledger.sources.filesystem import HadoopPath
from cropledger.sources.store import Store
from cropledger.streaming import jobs, sql
from tests.odd_rows import make_api_request, contact, make_raw_price, record
from tests.support import assert_matches_sql, collect_rows

STREAMED_TABLES = {
    "stream_clean_prices": "raw_prices",
    "stream_cleaning_counters": "raw_prices",
    "stream_monthly_averages": "price_records",
    "stream_latest_prices": "market_prices",
    "stream_farmer_updates": "api_requests",
    "stream_model_errors": "forecast_log",
}


@pytest.mark.parametrize("name, streamed", STREAMED_TABLES.items())
def test_result_is_independent_of_order_and_batching(
    name, streamed, spark, data_dir, duck, deliver, out_dir
):
    def read_input(table_name):
        return pq.read_table(Path(data_dir, f"{table_name}.parquet"))

    deliver(markets=read_input("markets"), farmers=read_input("farmers"))
    rows = read_input(streamed)
    shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
    for batch_index in range(3):
        input_dir = deliver(**{streamed: rows.take(shuffled_indices[batch_index::3])})
        result_df = getattr(jobs, name)(spark, input_dir, out_dir)
    assert_matches_sql(result_df, duck, getattr(sql, name.upper()))


@pytest.mark.parametrize("after_publishing", [False, True])
def test_rows_are_written_exactly_once_after_crash(
    after_publishing, spark, deliver, out_dir, monkeypatch
):
    original_publish = HadoopPath.publish_text

    def failing_publish(path, text):
        if after_publishing:
            original_publish(path, text)
        raise OSError("this run is ended on purpose")

    input_dir = deliver(raw_prices=[make_raw_price(), make_raw_price(variety="Second")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopPath, "publish_text", failing_publish)
        jobs.stream_clean_prices(spark, input_dir, out_dir)
    deliver(raw_prices=[make_raw_price(), make_raw_price(variety="Third")])
    cleaned_df = jobs.stream_clean_prices(spark, input_dir, out_dir)
    assert sorted(row.variety for row in cleaned_df.collect()) == [
        "Plain",
        "Second",
        "Third",
    ]


def test_stream_can_start_with_empty_source(spark, deliver, out_dir):
    input_dir = deliver()
    Path(input_dir, "raw_prices.parquet").mkdir(parents=True)
    assert jobs.stream_cleaning_counters(spark, input_dir, out_dir).count() == 0
    counters_df = jobs.stream_cleaning_counters(
        spark, deliver(raw_prices=[make_raw_price()]), out_dir
    )
    assert collect_rows(counters_df) == [("odd.csv", 1, 0, 0, 0, 0, 1)]


def test_outlier_alert_fences_stay_fixed_across_runs(spark, deliver, out_dir):
    later_date = record()["arrival_date"].replace(year=2025)
    jobs.stream_outlier_alerts(
        spark, deliver(price_records=[record(100.0), record(99.0, later_date)]), out_dir
    )
    input_dir = deliver(
        price_records=[
            record(500.0),
            record(101.0, later_date),
            record(100.0, later_date),
        ]
    )
    alerts_df = jobs.stream_outlier_alerts(spark, input_dir, out_dir).select(
        "modal_price", "reason"
    )
    assert sorted(collect_rows(alerts_df)) == [(99, "low"), (101, "high")]


def test_rejected_farmer_updates_are_deduplicated(spark, deliver, out_dir):
    invalid_requests = [
        make_api_request("update_farmer", contact(phone), farmer_id=9)
        for phone in ("6000000001", "bad")
    ]
    jobs.stream_farmer_updates(
        spark, deliver(farmers=[], api_requests=invalid_requests * 2), out_dir
    )
    rejected_df = Store(spark, out_dir).read("refused_farmer_changes").select("outcome")
    assert sorted(collect_rows(rejected_df)) == [("NOT_FOUND",), ("VALIDATION_ERROR",)]
