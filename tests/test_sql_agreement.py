"""Tests that every job with a reference SQL query matches it on typical and edge-case rows."""

import importlib.util

import pytest

from cropledger.cli import discover_jobs
from tests.support import assert_matches_sql, write_files


def _get_reference_sql(job_name: str) -> str | None:
    package = discover_jobs()[job_name].__module__.removesuffix(".jobs")
    if importlib.util.find_spec(f"{package}.sql") is None:
        return None
    return getattr(importlib.import_module(f"{package}.sql"), job_name.upper(), None)


JOBS_WITH_SQL = [name for name in discover_jobs() if _get_reference_sql(name)]


@pytest.fixture(scope="module")
def drop_folder(duck, tmp_path_factory) -> str:
    query = "SELECT file_path, list(line_text ORDER BY line_no) FROM price_file_lines GROUP BY 1"
    return write_files(
        tmp_path_factory.mktemp("drop"), dict(duck.sql(query).fetchall())
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_tables(name, spark, data_dir, duck):
    assert_matches_sql(
        discover_jobs()[name](spark, data_dir), duck, _get_reference_sql(name)
    )


@pytest.mark.parametrize("name", [name for name in JOBS_WITH_SQL if "_file" in name])
def test_job_matches_sql_on_files_split_across_partitions(
    name, spark, drop_folder, duck, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2048,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    assert_matches_sql(
        discover_jobs()[name](spark, drop_folder), duck, _get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "rejected_price_rows",
        "commodity_price_stats",
        "interaction_features",
        "prices_with_history",
        "submit_produce",
        "search_buyers",
        "market_price_history",
    ],
)
@pytest.mark.usefixtures("as_on_a_cluster")
def test_job_matches_sql_without_broadcast_joins(name, spark, data_dir, duck):
    assert_matches_sql(
        discover_jobs()[name](spark, data_dir), duck, _get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name", ["clean_prices", "build_date_features", "refresh_monthly_history"]
)
def test_job_matches_sql_in_another_time_zone_without_ansi_mode(
    name, spark, data_dir, duck, configure
):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_matches_sql(
        discover_jobs()[name](spark, data_dir), duck, _get_reference_sql(name)
    )
