"""Incremental refresh of the stored monthly history from newly loaded reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropledger.history import monthly
from cropledger.history.monthly import SERIES_KEYS
from cropledger.sources.scratch import materialize
from cropledger.sources.store import Store

TABLE = "monthly_history"
_MERGED_IDS = "merged_record_ids"
_MERGED_FILES = "merged_files"
_FILE_VERSION = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class MonthlyHistory:
    """Monthly sums per market and commodity code, plus the IDs of the reports already merged.

    Sums and IDs are committed atomically, so every report is counted exactly once, regardless of
    when it arrives, its ``loaded_at``, or how often a merge is repeated or restarted.
    """

    def __init__(self, store: Store):
        self._store = store

    def exists(self) -> bool:
        return TABLE in self._store

    def merge(self, records_df: DataFrame) -> None:
        """Merge records that have not been merged yet, upserting only the affected months."""
        merge_no = self._store.notes.get(TABLE, {"merges": 0})["merges"] + 1
        if _MERGED_IDS in self._store:
            min_id, max_id = records_df.agg(
                F.min("record_id"), F.max("record_id")
            ).first()
            in_range = F.col("record_id").between(min_id, max_id)
            merged_ids_df = self._store.read(_MERGED_IDS).filter(in_range)
            records_df = materialize(
                records_df.join(merged_ids_df, "record_id", "left_anti")
            )
        changes_df = self._affected_months(
            monthly.aggregate_series_by_month(records_df)
        )
        with self._store.commit():
            updates_df = changes_df.withColumn("merge_no", F.lit(merge_no))
            self._store.upsert(TABLE, updates_df, [*SERIES_KEYS, "month_index"])
            self._store.append(_MERGED_IDS, records_df.select("record_id"))
            new_record_count = self._store.rows_written(_MERGED_IDS)
            self._store.report(
                TABLE, {"merges": merge_no, "new_records": new_record_count}
            )

    def merge_new_files(self, archive_df: DataFrame) -> None:
        """Run ``merge`` on a file-based table, reading only new or rewritten files."""
        files_df = archive_df.selectExpr(f"{_FILE_VERSION} AS version").distinct()
        if _MERGED_FILES in self._store:
            files_df = files_df.join(
                self._store.read(_MERGED_FILES), "version", "left_anti"
            )
        with self._store.commit():
            # Safe to collect: one hash per file is smaller than Spark's own file listing.
            new_files = self._store.append(_MERGED_FILES, files_df).collect()
            versions = ", ".join(str(file.version) for file in new_files) or "NULL"
            self.merge(archive_df.filter(f"{_FILE_VERSION} IN ({versions})"))

    def read(self) -> DataFrame:
        """Return all months, with the ``action`` that the latest merge took on each."""
        in_latest_merge = F.col("merge_no") == self._store.notes[TABLE]["merges"]
        return self._store.read(TABLE).select(
            *SERIES_KEYS,
            *monthly.calendar_month(),
            "records",
            monthly.monthly_avg().alias("monthly_avg"),
            "prev_month_avg",
            F.when(in_latest_merge, F.col("action")).otherwise("kept").alias("action"),
        )

    def _affected_months(self, new_sums_df: DataFrame) -> DataFrame:
        """Return each month with new reports and the next month, whose ``prev_month_avg`` changes."""
        months_df = new_sums_df.withColumn("is_new", F.lit(True))
        if self.exists():
            months_df = materialize(months_df)
            existing_df = self._store.read(TABLE).join(
                months_df.select(*SERIES_KEYS), list(SERIES_KEYS), "left_semi"
            )
            months_df = months_df.unionByName(
                existing_df.select(*new_sums_df.columns, F.lit(False).alias("is_new"))
            )
        merged_df = months_df.groupBy(*SERIES_KEYS, "month_index").agg(
            F.sum("records").alias("records"),
            F.sum("total").alias("total"),
            F.bool_and("is_new").alias("only_new"),
            F.bool_or("is_new").alias("has_new"),
        )
        two_month_window = (
            Window.partitionBy(*SERIES_KEYS).orderBy("month_index").rangeBetween(-1, 0)
        )
        is_affected = F.max("has_new").over(two_month_window)
        return merged_df.select(
            *new_sums_df.columns,
            monthly.lagged_monthly_avg(1).alias("prev_month_avg"),
            F.when(F.col("only_new"), "inserted")
            .when(is_affected, "updated")
            .alias("action"),
        ).dropna(subset="action")


def timestamp_literal(text: str | None) -> Column:
    """Return a ``timestamp_ntz`` literal, comparable with ``loaded_at`` in any session time zone."""
    return F.lit(text).cast("timestamp_ntz")
