"""Tests for JDBC snapshots, using an embedded in-memory Derby database."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from cropledger.marketplace.calls import ID_COLUMNS
from cropledger.marketplace.jobs import snapshot_marketplace_database
from cropledger.sources.store import Store
from cropledger.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows

TABLE_ID_COLUMNS = {"farmers": "farmer_id", "markets": "market_id"}


def insert(url: str, table_name: str, df) -> None:
    df.toDF(*map(str.upper, df.columns)).write.jdbc(
        f"{url};create=true", table_name, mode="append"
    )


@pytest.fixture
def url(spark, data_dir) -> str:
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    url = f"jdbc:derby:memory:test_{uuid4().hex}"
    for table_name in ID_COLUMNS:
        insert(url, table_name, read_table(spark, data_dir, table_name))
    return url


@pytest.fixture
def restless_store(spark, data_dir, url, out_dir, monkeypatch):
    """Return a factory for stores that simulate concurrent inserts into the source database."""

    def make_store(num_inserts: int) -> Store:
        store = Store(spark, out_dir)
        new_ids = list(range(2**40, 2**40 + num_inserts))
        farmer_df = read_table(spark, data_dir, "farmers").limit(1)
        original_replace = store.replace

        def replace_and_insert_farmer(table_name, df):
            result = original_replace(table_name, df)
            if new_ids:
                insert(
                    url,
                    "farmers",
                    farmer_df.withColumn("farmer_id", F.lit(new_ids.pop())),
                )
            return result

        monkeypatch.setattr(store, "replace", replace_and_insert_farmer)
        return store

    return make_store


def test_snapshot_preserves_rows_and_schema_of_all_tables(
    spark, data_dir, url, out_dir
):
    summary_by_table = {
        row.table_name: row
        for row in snapshot_marketplace_database(spark, url, out_dir).collect()
    }
    for table_name in ID_COLUMNS:
        source_df = read_table(spark, data_dir, table_name)
        snapshot_df = read_table(spark, out_dir, table_name)
        assert (snapshot_df.dtypes, summary_by_table[table_name].records) == (
            source_df.dtypes,
            source_df.count(),
        )
        assert_same_rows(collect_rows(snapshot_df), collect_rows(source_df))
