"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from cropledger.cli import discover_jobs, main
from cropledger.sources.store import Store
from tests.odd_rows import record


def test_every_job_has_help(capsys):
    for args in ([], *([name] for name in discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
    assert "--last-training-year" in capsys.readouterr().out


def test_query_result_is_printed_and_saved(spark, data_dir, out_dir, capsys):
    assert (
        main(["extreme_price_records", data_dir, "--top", "1", "--out", out_dir]) == 0
    )
    assert "price_rank" in capsys.readouterr().out
    assert Store(spark, out_dir).read("extreme_price_records").count() == 1


def test_output_dir_is_passed_to_jobs_that_write(spark, data_dir, out_dir):
    assert main(["build_date_features", data_dir, "--out", out_dir, "--show", "0"]) == 0
    assert Store(spark, out_dir).notes["featured_prices"]["rows_removed"] > 0


@pytest.mark.usefixtures("spark")
def test_invalid_input_exits_with_error_message(out_dir, capsys):
    assert main(["records_by_year", out_dir]) == 1
    assert "holds no table 'price_records'" in capsys.readouterr().err


def test_jobs_can_be_chained_through_output_tables(spark, deliver, out_dir):
    january_rows = [record(price, date(2024, 1, 9)) for price in (100.0,) * 8 + (1e7,)]
    input_dir = deliver(price_records=[*january_rows, record(day=date(2024, 2, 1))])
    steps = (
        ["filter_price_outliers", input_dir],
        ["build_date_features", out_dir, "--table", "model_ready_prices"],
        ["build_historical_features", out_dir, "--table", "featured_prices", "--csv"],
    )
    assert [main([*step, "--out", out_dir, "--show", "0"]) for step in steps] == [
        0,
        0,
        0,
    ]
    (export_dir,) = Store(spark, out_dir).paths("build_historical_features_csv")
    lines = [
        line
        for csv_path in Path(export_dir).glob("*.csv")
        for line in csv_path.read_text().splitlines()
    ]
    assert "Oddland,Corner Yard,9001,2024,2,100.0,,100.0,100.0,100.0,100.0" in lines
