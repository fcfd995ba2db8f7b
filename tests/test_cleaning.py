"""Tests for the outputs, reports and error handling of the cleaning jobs."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cropledger.cleaning import archive, jobs
from cropledger.cleaning.sql import MERGE_PRICE_DELIVERIES
from cropledger.errors import InputError, MissingColumnsError, MissingInputError
from cropledger.profiling.jobs import records_by_year
from cropledger.sources.store import Store
from cropledger.sources.tables import read_table
from tests.odd_rows import (
    FILES,
    CSV_HEADER,
    CSV_LINE,
    RAW_PRICE,
    make_raw_price,
    record,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
    write_files,
)


@pytest.fixture
def drop_folder(tmp_path):
    reversed_column_lines = [
        ",".join(reversed(line.split(","))) for line in (CSV_HEADER, CSV_LINE)
    ]
    files = {
        "a.csv": [
            CSV_HEADER,
            CSV_LINE,
            CSV_LINE.replace("5/3/2024", "never"),
            CSV_LINE.replace(",90,", ",0,"),
        ],
        "later/b.csv": reversed_column_lines,
        "short.csv": ["State,District", "x,y"],
        "a.csv.bak": [CSV_HEADER, CSV_LINE.replace("Plain", "Old")],
        "clean_market_prices.csv": [CSV_HEADER, CSV_LINE.replace("Plain", "Own")],
    }
    return write_files(tmp_path / "drop", files)


def test_read_maps_columns_by_header_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 100, "spark.sql.files.openCostInBytes": 1}
    )
    plain_rows = [RAW_PRICE.values()] * 3 + [
        CSV_HEADER.split(","),
        [" \t"],
        ["Oddland", "Edge"],
        [],
    ]
    quoted_fields = (
        "Oddland",
        "Edge, East",
        'The "Old" Yard',
        "Test Root",
        None,
        " ",
        "2024-3-5",
    )
    expected = [
        *(
            ("odd/plain.csv", *fields, *[None] * (11 - len(fields)))
            for fields in plain_rows
        ),
        ("odd/a b+c%20é.csv", *quoted_fields, "9e1", "110", "1e2", "7.0"),
        (
            "odd/not_clean_market_prices.csv",
            *(RAW_PRICE | {"variety": "Other"}).values(),
        ),
    ]
    assert_same_rows(
        collect_rows(jobs.read_price_files(spark, write_files(tmp_path, FILES))),
        expected,
    )


def test_inspect_previews_first_records_and_infers_types(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 10, "spark.sql.files.openCostInBytes": 1}
    )
    lines = ['a,"b,c",d,e', "", '+1,1e3,"x""y", ', " 2,3", "never,shown"]
    input_dir = write_files(
        tmp_path, {"full.csv": lines, "bare.csv": ["a"], "other.txt": ["a"]}
    )
    expected = [
        ("full.csv", 1, "a", "integer", "+1| 2"),
        ("full.csv", 2, "b,c", "decimal", "1e3|3"),
        ("full.csv", 3, "d", "text", 'x"y|'),
        ("full.csv", 4, "e", "empty", " |"),
        ("bare.csv", 1, "a", "empty", None),
    ]
    assert_same_rows(
        collect_rows(jobs.inspect_price_files(spark, input_dir, records=2)), expected
    )


def test_cleaning_writes_csv_and_counters(spark, drop_folder, out_dir):
    for _ in range(2):
        jobs.clean_price_files(spark, drop_folder, out_dir)
    store = Store(spark, out_dir)
    (table_dir,) = store.paths("clean_market_prices")
    (csv_path,) = Path(table_dir).glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        CSV_HEADER,
        "Oddland,Edge,Corner Yard,Test Root,Plain,Prime,2024-03-05,90.0,110.0,100.0,9001",
    ]
    assert store.notes["cleaning_counters"] == {
        "total_rows": 4,
        "invalid_dates": 1,
        "missing_rows": 1,
        "non_positive_rows": 1,
        "bad_range_rows": 0,
        "duplicate_rows": 1,
        "clean_rows": 1,
    }
    assert (
        store.read("file_report").filter("status = 'refused'").first().file_path
        == "short.csv"
    )


def test_cleaning_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no folder"):
        jobs.clean_price_files(spark, str(tmp_path / "absent"))
    with pytest.raises(MissingInputError, match="no CSV file"):
        jobs.clean_price_files(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="no CSV file"):
        jobs.clean_price_files(spark, write_files(tmp_path, {"notes.txt": ["hello"]}))


def test_cleaning_returns_empty_table_when_all_files_are_rejected(
    spark, tmp_path, out_dir
):
    input_dir = write_files(tmp_path / "drop", {"short.csv": ["State", "x"]})
    assert jobs.clean_price_files(spark, input_dir, out_dir).count() == 0
    assert Store(spark, out_dir).notes["cleaning_counters"]["total_rows"] == 0


def test_cleaning_rejects_output_dir_inside_input_dir(spark, drop_folder):
    with pytest.raises(InputError, match="outside"):
        jobs.clean_price_files(spark, drop_folder, f"{drop_folder}/out")


def test_strict_header_check_raises_and_reports_rejected_files(
    spark, drop_folder, out_dir
):
    with pytest.raises(MissingColumnsError, match="short.csv lacks Market,Commodity"):
        jobs.check_file_headers(spark, drop_folder, out_dir, strict=True)
    rejected_df = Store(spark, out_dir).read("file_report").filter("status = 'refused'")
    assert collect_rows(rejected_df.select("file_path")) == [("short.csv",)]


EDGE_CASE_PATHS = [
    "d/ok.csv",
    "d/_late.csv",
    "d/.dot.csv",
    "_in/x.csv",
    "d/2024-03-05T10:30.csv",
    f"d/{'long' * 40}.csv",
]


def collect_file_paths(df) -> set[str]:
    return {row.file_path for row in df.collect()}


def make_file_line_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def test_line_table_input_reads_all_files_regardless_of_name(spark, deliver):
    files = {
        path: [CSV_HEADER, CSV_LINE.replace("Plain", path)] for path in EDGE_CASE_PATHS
    }
    input_dir = deliver(price_file_lines=make_file_line_rows(files))
    for job in (jobs.read_price_files, jobs.clean_price_files, jobs.import_price_files):
        assert sorted(row.variety for row in job(spark, input_dir).collect()) == sorted(
            files
        )
    assert collect_file_paths(jobs.inspect_price_files(spark, input_dir)) == set(files)


def test_directory_input_reports_unreadable_files(spark, tmp_path, caplog):
    input_dir = write_files(
        tmp_path,
        {"_SUCCESS": []} | dict.fromkeys(EDGE_CASE_PATHS, [CSV_HEADER, CSV_LINE]),
    )
    readable = EDGE_CASE_PATHS[::5]
    unreadable = EDGE_CASE_PATHS[1:5]
    statuses = dict(
        collect_rows(
            jobs.check_file_headers(spark, input_dir).select("file_path", "status")
        )
    )
    assert statuses == dict.fromkeys(readable, "accepted") | dict.fromkeys(
        unreadable, "unread"
    )
    assert collect_file_paths(jobs.read_price_files(spark, input_dir)) == set(readable)
    assert all(path in caplog.text for path in unreadable)
    with pytest.raises(MissingColumnsError, match="_late.csv lacks a name"):
        jobs.check_file_headers(spark, input_dir, strict=True)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_file_is_parsed_across_partitions(spark, deliver):
    lines = [CSV_HEADER, *(CSV_LINE.replace("Plain", f"Sort {i}") for i in range(900))]
    input_dir = deliver(
        price_file_lines=make_file_line_rows(
            {"large.csv": lines, "small.csv": lines[:9]}
        )
    )
    partition_sizes_df = (
        jobs.read_price_files(spark, input_dir).groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in collect_rows(partition_sizes_df)) < 300


def test_import_preserves_source_line_numbers_and_existing_ids(
    spark, tmp_path, out_dir
):
    def run_import(files):
        records_df = jobs.import_price_files(
            spark, write_files(tmp_path / "drop", files), out_dir
        )
        return dict(collect_rows(records_df.select("variety", "record_id")))

    assert run_import({"m.csv": [CSV_HEADER, "", "", CSV_LINE, "", "broken"]}) == {
        "Plain": 1
    }
    assert collect_rows(jobs.rejected_price_rows(spark, out_dir).select("line_no")) == [
        (6,)
    ]
    earlier_sorting_file = {
        "a.csv": [CSV_HEADER, CSV_LINE.replace("Plain", "New"), CSV_LINE]
    }
    assert run_import(earlier_sorting_file) == run_import({}) == {"Plain": 1, "New": 2}


def test_import_output_is_readable_by_downstream_jobs(spark, drop_folder, out_dir):
    jobs.import_price_files(spark, drop_folder, out_dir)
    assert collect_rows(records_by_year(spark, out_dir)) == [(2024, 1)]
    expected = [
        ("a.csv", 3, "bad_date", None, None),
        ("a.csv", 4, "non_positive", None, None),
        ("later/b.csv", 2, "duplicate", "a.csv", 2),
    ]
    assert_same_rows(collect_rows(jobs.rejected_price_rows(spark, out_dir)), expected)


def test_cleaning_raises_on_missing_column(spark, deliver):
    input_dir = deliver(
        raw_prices=pa.Table.from_pylist([make_raw_price()]).drop_columns("grade")
    )
    with pytest.raises(MissingColumnsError, match="grade"):
        jobs.clean_prices(spark, input_dir)


def test_strict_cleaning_accepts_escaped_column_names_and_writes_reports(
    spark, deliver, out_dir
):
    rows = [
        make_raw_price(),
        make_raw_price(),
        make_raw_price(market=" Corner Yard"),
        make_raw_price(grade=""),
        make_raw_price(min_price="105"),
    ]
    escaped_table = pa.Table.from_pylist(rows).rename_columns(
        {"min_price": "Min_x0020_Price"}
    )
    assert (
        jobs.clean_prices_strict(
            spark, deliver(raw_prices=escaped_table), out_dir
        ).count()
        == 2
    )
    store = Store(spark, out_dir)
    counters = store.notes["strict_counters"]
    assert [
        counters[name] for name in ("duplicate_rows", "null_grade", "disordered_rows")
    ] == [1] * 3
    coverage = store.read("strict_coverage").first()
    assert (coverage.markets, coverage.first_date) == (1, date(2024, 3, 5))
    assert {row.p50 for row in store.read("strict_price_summary").collect()} == {
        90,
        100,
        110,
    }
    assert store.read("strict_clean_prices").count() == 2


def test_quarantine_preserves_raw_values(spark, deliver, out_dir):
    jobs.rejected_price_rows(
        spark, deliver(raw_prices=[make_raw_price(modal_price=" n/a")]), out_dir
    )
    (row,) = Store(spark, out_dir).read("quarantine").collect()
    assert (row.reason, row.modal_price) == ("missing", " n/a")


def test_merge_is_idempotent(spark, deliver, out_dir):
    input_dir = deliver(
        price_records=[record(), record(grade=None)],
        raw_prices=[make_raw_price(), make_raw_price(variety="")],
    )
    first_run, second_run = (
        collect_rows(jobs.merge_price_deliveries(spark, input_dir, out_dir))
        for _ in range(2)
    )
    assert sorted(row[-1] for row in first_run) == ["inserted", "kept", "updated"]
    assert sorted(row[-1] for row in second_run) == ["kept", "unchanged", "unchanged"]
    assert_same_rows((row[:-1] for row in first_run), (row[:-1] for row in second_run))


def test_merge_atomically_rewrites_only_affected_partitions(
    spark, deliver, out_dir, monkeypatch
):
    def get_partition_paths():
        paths = Store(spark, out_dir).paths("current_reports")
        return {path.rpartition("=")[2]: path for path in paths}

    archived_rows = [record(7.0, date(2024, month, 5)) for month in (1, 2, 3)]
    jobs.merge_price_deliveries(
        spark, deliver(price_records=archived_rows, raw_prices=[]), out_dir
    )
    paths_before = get_partition_paths()
    input_dir = deliver(raw_prices=[make_raw_price()])

    with monkeypatch.context() as patch, pytest.raises(Exception, match="on purpose"):
        error_col = F.raise_error("on purpose").cast("string")
        patch.setattr(
            archive,
            "merge_reports",
            lambda _, updates_df: updates_df.withColumn("action", error_col),
        )
        jobs.merge_price_deliveries(spark, input_dir, out_dir)
    assert get_partition_paths() == paths_before

    merged_df = jobs.merge_price_deliveries(spark, input_dir, out_dir).select(
        "modal_price", "action"
    )
    assert sorted(collect_rows(merged_df)) == [
        (7, "kept"),
        (7, "kept"),
        (100, "updated"),
    ]
    assert [
        month for month, _ in get_partition_paths().items() - paths_before.items()
    ] == ["2024-03"]
    superseded = Store(spark, out_dir).superseded_paths("current_reports")
    assert paths_before["2024-03"] in superseded
    assert not any(
        path.startswith(old_path)
        for path in get_partition_paths().values()
        for old_path in superseded
    )


def test_each_merge_step_shuffles_once(spark, deliver, capsys):
    input_dir = deliver(
        price_records=[record(), record(grade=None)],
        raw_prices=[make_raw_price(), make_raw_price()],
    )
    records_df = read_table(spark, input_dir, "price_records")
    for step_df in (
        archive.current_reports(records_df),
        archive.latest_delivered_reports(read_table(spark, input_dir, "raw_prices")),
        archive.merge_reports(records_df, records_df),
    ):
        step_df.explain()
        assert capsys.readouterr().out.count("- Exchange") == 1


def test_merge_bounds_task_size_for_large_month_and_hot_key(
    spark, deliver, monkeypatch
):
    monkeypatch.setattr(archive, "_TASK_ROWS", 20)
    markets = [f"Yard {i}" for i in range(200)]
    input_dir = deliver(
        price_records=[record(market=market) for market in markets[:150]]
        + [record(float(price)) for price in range(1, 100)],
        raw_prices=[make_raw_price(market=market) for market in markets[100:]]
        + [make_raw_price(modal_price=str(90 + i % 7)) for i in range(100)],
    )
    merged_df = jobs.merge_price_deliveries(spark, input_dir)
    assert_matches_sql(merged_df, connect(input_dir), MERGE_PRICE_DELIVERIES)
    assert (
        max(
            row_count
            for _, row_count in collect_rows(
                merged_df.groupBy(F.input_file_name()).count()
            )
        )
        <= 40
    )
