"""Tests for monthly price lags against hand-computed values, and for incremental history merges."""

from datetime import date, datetime

from cropledger.history import jobs
from cropledger.sources.store import Store
from tests.odd_rows import record
from tests.support import assert_same_rows, collect_rows


def test_lags_respect_month_gaps_and_series_boundaries(spark, deliver):
    price_by_month = {
        (2022, 10): 1.0,
        (2022, 11): 2.0,
        (2023, 1): 3.0,
        (2023, 10): 4.0,
        (2023, 11): 9.0,
    }
    rows = [
        record(price, date(*year_month, 15))
        for year_month, price in price_by_month.items()
    ]
    input_dir = deliver(
        price_records=[*rows, record(500.0, date(2022, 12, 1), market="Neighbour")]
    )
    history_df = jobs.market_commodity_history(spark, input_dir).filter(
        "market != 'Neighbour'"
    )
    assert [row[5:] for row in sorted(collect_rows(history_df))] == [
        (None, None, None, None),
        (1, 1, None, 1),
        (2, None, None, 1.5),
        (9, None, 1, 2),
        (1, 4, 2, 3),
    ]


def test_refresh_merges_each_record_once_and_writes_only_changed_rows(
    spark, deliver, out_dir
):
    def refresh(*rows):
        history_df = jobs.refresh_monthly_history(
            spark, deliver(price_records=list(rows)), out_dir
        )
        return [row[3:] for row in sorted(collect_rows(history_df))]

    initial_records = [
        record(10.0 * month, date(2024, month, 1)) for month in (1, 2, 3)
    ]
    late_record = record(
        30.0, date(2024, 1, 2), loaded_at=datetime(2026, 7, 1, 0, 0, 0, 1)
    )
    expected_merged = [
        (1, 2, 20, None, "updated"),
        (2, 1, 20, 20, "updated"),
        (3, 1, 30, 20, "kept"),
    ]
    assert refresh(*initial_records, late_record) == expected_merged
    assert Store(spark, out_dir).rows_written("monthly_history") == 2

    expected_unchanged = [(*row[:-1], "kept") for row in expected_merged]
    assert refresh() == expected_unchanged
    new_record = record(5.0, date(2024, 4, 1), loaded_at=datetime(2026, 8, 1))
    assert refresh(new_record) == [*expected_unchanged, (4, 1, 5, 30, "inserted")]


def test_incremental_refresh_matches_rebuild_with_tied_or_earlier_load_times(
    spark, deliver, out_dir
):
    def refresh(*rows):
        input_dir = deliver(price_records=list(rows))
        history_df = jobs.refresh_monthly_history(spark, input_dir, out_dir).drop(
            "action"
        )
        return input_dir, collect_rows(history_df)

    load_time = datetime(2026, 8, 1)
    first_record = record(10.0, loaded_at=load_time)
    refresh(record(20.0), first_record)
    refresh(record(30.0, loaded_at=load_time))
    input_dir, merged_rows = refresh(record(40.0, loaded_at=datetime(2020, 1, 1)))
    assert [row[4:6] for row in merged_rows] == [(4, 25)]
    assert_same_rows(
        merged_rows,
        collect_rows(jobs.refresh_monthly_history(spark, input_dir).drop("action")),
    )

    # Archive compaction rewrites already merged records into a new file.
    assert refresh()[1] == refresh(first_record)[1] == merged_rows
    assert Store(spark, out_dir).notes["monthly_history"]["new_records"] == 0
    assert Store(spark, out_dir).rows_written("merged_files") == 1
