"""Tests for CSV exports and their control totals, using an independent parser for round trips."""

import csv
from datetime import date
from pathlib import Path

import pytest

from cropledger.evaluation import jobs, sql
from cropledger.sources.store import Store
from tests.odd_rows import make_forecast
from tests.support import assert_same_rows, collect_rows

EXPORTS = (
    "prediction_errors",
    "robust_evaluation",
    "commodity_performance",
    "model_comparison",
)

# Synthetic names that CSV writers often quote or escape incorrectly.
EDGE_CASE_NAMES = [
    'a,"b"',
    "back\\",
    '\\"',
    "two\nlines",
    "a\r\nb",
    "a\rb",
    " pad\t",
    "#é😀",
    '""',
    "",
    None,
]


def magnitude(value) -> float:
    if isinstance(value, date):
        return (value - date(1970, 1, 1)).days
    return len(value) if isinstance(value, str) else abs(value)


def test_control_totals_match_reference_sql(spark, data_dir, duck):
    expected = []
    for export_name in EXPORTS:
        result = duck.sql(getattr(sql, export_name.upper()))
        for position, (column, values) in enumerate(
            zip(result.columns, zip(*result.fetchall())), 1
        ):
            magnitudes = [
                magnitude(value) for value in values if value not in (None, "")
            ]
            totals = len(values), len(values) - len(magnitudes), float(sum(magnitudes))
            expected.append((export_name, column, position, *totals))
    assert_same_rows(
        collect_rows(jobs.export_evaluation_csv(spark, data_dir)), expected
    )


def test_edge_case_values_round_trip(spark, deliver, out_dir):
    forecasts = [
        make_forecast("m", 0.1 + 0.2, 1e-9, variety=name) for name in EDGE_CASE_NAMES
    ]
    totals_df = jobs.export_evaluation_csv(
        spark, deliver(forecast_log=forecasts), out_dir
    )
    (csv_path,) = Path(*Store(spark, out_dir).paths("prediction_errors_csv")).glob(
        "*.csv"
    )
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        rows = list(csv.DictReader(csv_file))
    assert [row["variety"] for row in rows] == [name or "" for name in EDGE_CASE_NAMES]
    assert {(float(row["actual_price"]), row["arrival_date"]) for row in rows} == {
        (0.1 + 0.2, "2025-02-01")
    }
    variety_totals = totals_df.filter("column_name = 'variety'").first()
    assert variety_totals[3:] == (
        len(EDGE_CASE_NAMES),
        2,
        len("".join(filter(None, EDGE_CASE_NAMES))),
    )


def test_empty_export_reports_zero_totals_for_its_columns(spark, deliver):
    totals_df = jobs.export_evaluation_csv(spark, deliver(forecast_log=[]))
    assert {row[3:] for row in collect_rows(totals_df)} == {(0, 0, 0)}
    assert totals_df.select("export_name").distinct().count() == 4


def test_any_stored_table_can_be_exported(spark, deliver, out_dir):
    jobs.robust_evaluation(
        spark, deliver(forecast_log=[make_forecast("m", 10.0, 7.0)]), out_dir
    )
    totals_df = jobs.export_evaluation_csv(
        spark, out_dir, tables="hit_counts,price_band_metrics"
    )
    assert totals_df.filter(
        "column_name = 'mae'"
    ).first().control_total == pytest.approx(3)
