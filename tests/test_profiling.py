"""Tests for the profiling jobs' output reports and the error bounds of their approximations."""

import csv
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropledger.errors import MissingInputError
from cropledger.profiling import jobs, sketches
from cropledger.schemas import NAME_COLUMNS
from cropledger.sources.store import Store
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def sorted_prices(duck):
    query = """SELECT commodity, list(modal_price ORDER BY modal_price) FROM price_records
        WHERE commodity IS NOT NULL AND modal_price IS NOT NULL GROUP BY commodity"""
    return dict(duck.sql(query).fetchall())


@pytest.fixture(scope="module")
def many_reports(spark):
    """Return price records whose cardinality far exceeds the capacity of a sketch."""
    name_cols = {name: F.col("id").cast("string") for name in NAME_COLUMNS} | {
        "commodity": F.lit("one")
    }
    shuffled_price = (F.col("id") * 7919 % 200_000).cast("double")
    other_cols = {"modal_price": shuffled_price, "arrival_date": F.current_date()}
    return spark.range(200_000).withColumns(name_cols | other_cols)


def is_near_quantile(estimate, prices, quantile, relative_error) -> bool:
    size = len(prices)
    min_rank = math.floor((quantile - relative_error) * size)
    max_rank = math.ceil((quantile + relative_error) * size) + 1
    return prices[max(min_rank, 1) - 1] <= estimate <= prices[min(max_rank, size) - 1]


def test_coverage_report_requires_input_and_writes_records_by_year(
    spark, data_dir, out_dir
):
    with pytest.raises(MissingInputError, match="price_records"):
        jobs.coverage_report(spark, out_dir)
    jobs.coverage_report(spark, data_dir, out_dir)
    yearly_df = Store(spark, out_dir).read("records_by_year")
    assert_same_rows(
        collect_rows(yearly_df), collect_rows(jobs.records_by_year(spark, data_dir))
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_statistics_are_written_in_rank_order(spark, data_dir, out_dir, sorted_prices):
    jobs.commodity_price_stats(spark, data_dir, out_dir, top=3)
    store = Store(spark, out_dir)
    files = sorted(Path(store.paths("commodity_price_statistics")[0]).glob("*.csv"))
    csv_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [int(row["max_rank"]) for row in csv_rows] == list(
        range(1, len(sorted_prices) + 1)
    )
    assert [row.max_rank for row in store.read("top_commodities").collect()] == [
        1,
        2,
        3,
    ]


def test_outlier_examples_are_top_ranked_suspicious_prices(spark, data_dir, out_dir):
    jobs.price_outlier_report(spark, data_dir, out_dir, low_examples=2, high_examples=2)
    top_rows = (
        jobs.suspicious_price_records(spark, data_dir)
        .filter("list_rank <= 2")
        .collect()
    )
    for kind in ("low", "high"):
        examples = Store(spark, out_dir).read(f"{kind}_price_examples").collect()
        assert {row.record_id for row in examples} == {
            row.record_id for row in top_rows if row.kind == kind
        }


def test_outlier_filter_row_counts_reconcile(spark, data_dir, out_dir, duck):
    kept_count = jobs.filter_price_outliers(spark, data_dir, out_dir).count()
    [(total_count,)] = duck.sql("SELECT count(*) FROM price_records").fetchall()
    expected = {
        "rows_in": total_count,
        "rows_removed": total_count - kept_count,
        "rows_kept": kept_count,
    }
    assert Store(spark, out_dir).notes["model_ready_prices"] == expected


def test_small_coverage_counts_are_exact(spark, data_dir, duck):
    exact_sql = f"""SELECT coalesce(year(arrival_date)::VARCHAR, 'all'), count(*),
        count(DISTINCT market), count(DISTINCT commodity), count(DISTINCT variety),
        count(DISTINCT ({", ".join(NAME_COLUMNS)}))
        FROM price_records WHERE arrival_date IS NOT NULL GROUP BY ROLLUP (year(arrival_date))"""
    assert_same_rows(
        collect_rows(jobs.approx_coverage_counts(spark, data_dir)),
        duck.sql(exact_sql).fetchall(),
    )


def test_large_coverage_counts_are_within_tolerance_and_ignore_duplicates(many_reports):
    baseline_rows = sketches.estimate_coverage(many_reports).drop("records").collect()
    with_duplicates_df = sketches.estimate_coverage(
        many_reports.union(many_reports).repartition(3)
    )
    assert_same_rows(baseline_rows, with_duplicates_df.drop("records").collect())
    assert (baseline_rows[0].markets, baseline_rows[0].series) == pytest.approx(
        (200_000, 200_000), rel=0.05
    )


def test_approx_quantiles_are_within_error_bounds(
    spark, data_dir, sorted_prices, many_reports
):
    prices = sorted_prices | {"one": np.arange(200_000)}
    rows = jobs.approx_price_quantiles(spark, data_dir).union(
        sketches.estimate_quantiles(many_reports)
    )
    rows = rows.collect()
    assert len(rows) == 9 * len(prices)
    for row in rows:
        assert row.records == len(prices[row.commodity])
        assert is_near_quantile(
            row.price, prices[row.commodity], row.permille / 1000, 0.0005
        )


def test_approx_iqr_fences_are_consistent_with_quartiles(
    spark, data_dir, sorted_prices
):
    rows = jobs.approx_iqr_fences(spark, data_dir).collect()
    assert len(rows) == len(sorted_prices)
    for row in rows:
        prices, margin = sorted_prices[row.commodity], 1.5 * (row.q3 - row.q1)
        assert is_near_quantile(row.q1, prices, 0.25, 0.001)
        assert is_near_quantile(row.q3, prices, 0.75, 0.001)
        assert (row.lower_fence, row.upper_fence) == (
            max(0, row.q1 - margin),
            row.q3 + margin,
        )
        assert row.kept_records == sum(
            row.lower_fence <= price <= row.upper_fence for price in prices
        )
