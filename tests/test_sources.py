"""Tests for input tables, scratch storage and the output table store."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cropledger.errors import InputError, MissingColumnsError, MissingInputError
from cropledger.sources import store as store_module
from cropledger.sources.filesystem import HadoopPath
from cropledger.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    get_checkpoint_dir,
)
from cropledger.sources.store import Store
from cropledger.sources.tables import read_table, create_small_table, get_table_version
from tests.odd_rows import record
from tests.support import assert_same_rows, collect_rows


def make_key_value_df(spark, **values):
    rows = [{"key": key, "value": value} for key, value in values.items()]
    return create_small_table(spark, rows, "key string, value int")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert scoped_files and not any(
        HadoopPath(spark, file).exists() for file in scoped_files
    )
    assert outer_df.count() == materialize(spark.range(3)).count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_errors_name_missing_tables_and_columns(spark, deliver):
    input_dir = deliver(markets=pa.table({"market_id": [1], "state": ["x"]}))
    with pytest.raises(MissingColumnsError, match="market_name, location, district"):
        read_table(spark, input_dir, "markets")
    with pytest.raises(MissingInputError, match="farmers"):
        read_table(spark, input_dir, "farmers")


def test_table_version_changes_only_when_files_change(spark, deliver):
    input_dir = deliver(price_records=[record()])
    initial_version = get_table_version(spark, input_dir, "price_records")
    assert get_table_version(spark, input_dir, "price_records") == initial_version
    assert (
        get_table_version(spark, deliver(price_records=[record()]), "price_records")
        != initial_version
    )


def test_failed_commit_rolls_back_tables_and_metadata(spark, out_dir):
    store = Store(spark, out_dir)
    store.replace_all(first=spark.range(2), second=spark.range(3))
    failing_df = spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull())
    with pytest.raises(PySparkException), store.commit():
        store.replace("first", spark.range(10))
        store.note("progress", 1)
        store.replace("second", failing_df)
    for reader in (store, Store(spark, out_dir)):
        assert (
            reader.read("first").count(),
            reader.read("second").count(),
            reader.notes,
        ) == (2, 3, {})


def test_replace_does_not_delete_existing_files(spark, out_dir):
    Path(out_dir).mkdir()
    Path(out_dir, "mine.txt").write_text("keep")
    previous_df = Store(spark, out_dir).replace("table", spark.range(2))
    Store(spark, out_dir).replace("table", spark.range(5))
    assert (previous_df.count(), Store(spark, out_dir).read("table").count()) == (2, 5)
    assert Path(out_dir, "mine.txt").exists()
    (superseded_path,) = Store(spark, out_dir).superseded_paths("table")
    assert all(superseded_path in file for file in previous_df.inputFiles())


def test_second_concurrent_writer_fails(spark, out_dir):
    first_writer = Store(spark, out_dir)
    second_writer = Store(spark, out_dir)
    first_writer.note("by", "first")
    with pytest.raises(FileExistsError):
        second_writer.note("by", "second")
    assert Store(spark, out_dir).notes == {"by": "first"}


def test_upserts_apply_in_order_without_rewriting_large_part(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store = Store(spark, out_dir)
    expected = dict.fromkeys("abcdefghij", 9)
    store.upsert("table", make_key_value_df(spark, **expected), ["key"])
    (large_part,) = store.paths("table")
    for batch in ({"a": 5}, {"a": 1, "z": 1}, {"b": 0, "z": 2}, {"z": 0}):
        store.upsert("table", make_key_value_df(spark, **batch), ["key"])
        expected |= batch
        assert_same_rows(
            collect_rows(Store(spark, out_dir).read("table")), expected.items()
        )
        assert store.paths("table")[0] == large_part and len(store.paths("table")) <= 3


def test_appends_are_compacted(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store = Store(spark, out_dir)
    batch_sizes = [1, 1, 0, 0, 0, 1, 1, 2]
    for size in batch_sizes:
        store.append("table", spark.range(size))
        assert store.rows_written("table") == size and len(store.paths("table")) <= 4
    assert store.read("table").count() == sum(batch_sizes)


def test_csv_round_trip_preserves_values(spark, out_dir):
    texts = [
        None,
        "",
        " padded\t",
        'a "quoted", text',
        "back\\slash",
        "two\nlines",
        "#first",
        "हाट",
    ]
    df = create_small_table(
        spark, [{"text": t, "n": 0.1 + 0.2} for t in texts], "text string, n double"
    )
    assert_same_rows(
        collect_rows(Store(spark, out_dir).replace("table", df, "csv")),
        collect_rows(df),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("rows", [0, 5000])
def test_small_table_is_not_written_as_one_file_per_shuffle_partition(
    rows, spark, configure
):
    cores = spark.sparkContext.defaultParallelism
    configure({"spark.sql.shuffle.partitions": 10 * cores})
    counts_df = (
        spark.range(5000).filter(f"id < {rows}").groupBy(F.col("id") % 1000).count()
    )
    materialized_df, metrics = materialize_with_metrics(counts_df, rows=F.sum("count"))
    assert len(materialized_df.inputFiles()) <= cores and (metrics["rows"] or 0) == rows
