"""Maintain the archive of typed reports and the current report per market, product and day."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.cleaning import rules
from cropledger.functions.dates import year_month
from cropledger.operators.keyed import group_by_hashed_key, join_null_safe, last_per_key
from cropledger.operators.ordering import with_row_number
from cropledger.schemas import (
    NAME_COLUMNS,
    LINEAGE_COLUMNS,
    PRICE_COLUMNS,
    REPORT_FIELDS,
)
from cropledger.sources.scratch import materialize, materialize_with_metrics
from cropledger.sources.store import Store
from cropledger.sources.tables import create_small_table

REPORT_KEY = (*NAME_COLUMNS, "arrival_date")
_VALUES = (*PRICE_COLUMNS, "commodity_code")
_DEALT_KEY = ("_task", *REPORT_KEY)
_MARKET = ("state", "district", "market")

# Approximate row limit per task, small enough to sort in memory regardless of archive size.
_TASK_ROWS = 250_000


class CurrentReportsTable:
    """Persisted table of the current report for each key, partitioned by trading month."""

    _TABLE = "current_reports"

    def __init__(self, store: Store):
        self._store = store

    def exists(self) -> bool:
        return self._TABLE in self._store

    def start(self, records: DataFrame) -> None:
        """Initialize the table from the archive."""
        self._write(
            current_reports(records).withColumn("action", F.lit("kept")), merge_no=0
        )

    def merge(self, raw_df: DataFrame) -> None:
        """Clean an incoming batch and upsert it, rewriting only the affected month partitions."""
        incoming_df, metrics = materialize_with_metrics(
            latest_delivered_reports(raw_df),
            months=F.collect_set(year_month("arrival_date")),
        )
        existing_df = self._store.read_partitions(self._TABLE, metrics["months"])
        merge_count = self._store.notes[self._TABLE]["merges"]
        self._write(merge_reports(existing_df, incoming_df), merge_count + 1)

    def read(self) -> DataFrame:
        """Return all current reports with the ``action`` applied to each by the latest merge."""
        in_latest_merge = F.col("merge_no") == self._store.notes[self._TABLE]["merges"]
        action = F.when(in_latest_merge, F.col("action")).otherwise("kept")
        return (
            self._store.read(self._TABLE).withColumn("action", action).drop("merge_no")
        )

    def _write(self, reports_df: DataFrame, merge_no: int) -> None:
        versioned_df = reports_df.withColumn("merge_no", F.lit(merge_no))
        with self._store.commit():
            self._store.replace_partitions(
                self._TABLE, versioned_df, year_month("arrival_date"), dealt=True
            )
            self._store.report(self._TABLE, {"merges": merge_no})


def new_records(raw_df: DataFrame, archive_df: DataFrame | None) -> DataFrame:
    """Return clean reports not yet archived, continuing the id sequence in source order."""
    reports_df, last_id = rules.clean(raw_df), 0
    if archive_df is not None:
        reports_df = join_null_safe(reports_df, archive_df, REPORT_FIELDS, "left_anti")
        last_id = archive_df.agg(F.max("record_id")).first()[0] or 0
    return with_row_number(reports_df, [], LINEAGE_COLUMNS, "number").select(
        (F.col("number") + last_id).alias("record_id"),
        *REPORT_FIELDS,
        F.col("received_at").alias("loaded_at"),
    )


def current_reports(records: DataFrame) -> DataFrame:
    """Return the most recently loaded archive row for each report key."""
    order_cols = ["loaded_at", "record_id"]
    valid_key_df = records.dropna(subset=[*rules.ESSENTIAL_NAMES, "arrival_date"])
    keep_latest = partial(
        last_per_key, keys=_DEALT_KEY, order=order_cols, together=_MARKET
    )
    return _deduplicate_by_key(
        valid_key_df.select(*REPORT_FIELDS, *order_cols), keep_latest
    ).drop(*order_cols)


def latest_delivered_reports(raw_df: DataFrame) -> DataFrame:
    """Return the most recently received clean row for each report key."""

    def keep_latest(valid_df: DataFrame) -> DataFrame:
        deduped_df = rules.drop_copies(valid_df, "_task")
        return last_per_key(
            deduped_df, _DEALT_KEY, ["received_at", *LINEAGE_COLUMNS], _MARKET
        )

    return _deduplicate_by_key(
        materialize(rules.valid_reports(raw_df)), keep_latest
    ).select(*REPORT_FIELDS)


def merge_reports(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming reports into the existing ones, recording the ``action`` for each key."""
    old, new = F.col("old"), F.col("new")
    values = F.struct(*_VALUES)
    is_new = F.col("is_new")
    versions_df, num_tasks = _assign_task_ids(
        existing_df.select(*REPORT_FIELDS, F.lit(False).alias("is_new")).union(
            incoming_df.select(*REPORT_FIELDS, F.lit(True))
        )
    )
    paired_df = group_by_hashed_key(
        versions_df.repartitionById(num_tasks, "_task"), _DEALT_KEY, _MARKET
    ).agg(
        F.max(F.when(~is_new, values)).alias("old"),
        F.max(F.when(is_new, values)).alias("new"),
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged_df = paired_df.withColumn("values", F.coalesce(new, old))
    return merged_df.select(*REPORT_KEY, "values.*", action.alias("action"))


def _deduplicate_by_key(
    reports_df: DataFrame, dedup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Keep one row per key using ``dedup_fn``, partitioned so that each task spans few months.

    Rows of tasks skewed by a hot key are first deduplicated map-side, before the shuffle.
    """
    assigned_df, num_tasks = _assign_task_ids(reports_df)
    skewed_tasks = (
        assigned_df.groupBy("_task")
        .count()
        .filter(F.col("count") > 2 * _TASK_ROWS)
        .collect()
    )
    if skewed_tasks:
        is_skewed = F.col("_task").isin([task_id for task_id, _ in skewed_tasks])
        assigned_df = assigned_df.filter(~is_skewed).unionByName(
            dedup_fn(assigned_df.filter(is_skewed))
        )
    return dedup_fn(assigned_df.repartitionById(num_tasks, "_task")).drop("_task")


def _assign_task_ids(reports_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the dated reports with a ``_task`` partition id per key, and the number of tasks.

    Rows are range-partitioned by month into evenly sized tasks, with the key's hash determining
    the offset within a month. A single shuffle therefore both co-locates each key's rows and
    clusters the data for writing by month.
    """
    monthly_df = reports_df.withColumn(
        "_month", F.year("arrival_date") * 12 + F.month("arrival_date")
    )
    month_ranges, total_rows = [], 0
    for month, row_count in (
        monthly_df.groupBy("_month").count().orderBy("_month").collect()
    ):
        month_ranges.append(
            {"_month": month, "_before": total_rows, "_rows": row_count}
        )
        total_rows += row_count
    spark = reports_df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_rows / _TASK_ROWS)
    )
    ranges_df = create_small_table(
        spark, month_ranges, "_month int, _before bigint, _rows bigint"
    )
    offset = F.col("_before") + F.pmod(F.xxhash64(*REPORT_KEY), F.col("_rows"))
    task_id = (offset * num_tasks / max(total_rows, 1)).cast("int").alias("_task")
    return (
        monthly_df.join(F.broadcast(ranges_df), "_month").select(
            *reports_df.columns, task_id
        ),
        num_tasks,
    )
