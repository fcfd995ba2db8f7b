"""A table store for a job's output directory, with atomic multi-table commits.

Every write goes to a new subdirectory (a part). A small JSON manifest, published last, lists the
parts that make up each table. A failed run leaves the previous manifest in effect, and nothing is
ever overwritten or deleted. Only one job at a time may write to a directory.
"""

from __future__ import annotations

import copy
import json
import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cropledger.errors import MissingInputError
from cropledger.operators.keyed import join_null_safe, last_per_key
from cropledger.operators.parallel import run_concurrently
from cropledger.sources.filesystem import HadoopPath
from cropledger.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# When an append would exceed this many parts, the table's small recent parts are compacted into one.
MAX_PARTS = 16

# Standard CSV that round-trips: null is an empty field, and '' is a quoted empty field.
_CSV = {"header": True, "escape": '"', "dateFormat": "yyyy-MM-dd"}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_READ_OPTIONS = {"parquet": {}, "csv": {**_CSV, "nullValue": "\0", "multiLine": True}}


class Store:
    """Named tables and metadata stored in ``folder``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)
        self._manifests = HadoopPath(spark, f"{self.folder}/_manifests")
        self._manifest: dict[str, Any] = {"version": 0, "tables": {}, "notes": {}}
        self._writing = False
        manifest_files = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        if manifest_files:
            self._manifest = json.loads(
                (self._manifests / max(manifest_files)).read_text()
            )

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    @property
    def notes(self) -> dict[str, Any]:
        """The counters, metadata and progress markers stored in the manifest."""
        return self._manifest["notes"]

    def paths(self, name: str) -> list[str]:
        """Return the directories that hold the table's current data files, for external readers."""
        return [f"{self.folder}/{part}" for part in self._entry(name)["parts"]]

    def superseded_paths(self, name: str) -> list[str]:
        """Return unreferenced directories from earlier or failed runs, for a retention job to delete."""
        table_dir = HadoopPath(self.spark, f"{self.folder}/{name}")
        current_paths = set(self.paths(name))
        all_paths = set()
        for part_dir in (table_dir / part for part in table_dir.names()):
            partitions = [
                f"{part_dir}/{child}" for child in part_dir.names() if "=" in child
            ]
            all_paths.update(partitions or [str(part_dir)])
        return sorted(all_paths - current_paths)

    def rows_written(self, name: str) -> int:
        """Return the row count of the table's most recent write."""
        return list(self._entry(name)["parts"].values())[-1]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the table."""
        entry = self._entry(name)
        return self._current_rows(entry, list(entry["parts"]))

    def read_partitions(self, name: str, labels: Collection[str]) -> DataFrame:
        """Read the partitions written by ``replace_partitions`` whose value is in ``labels``."""
        entry = self._entry(name)
        return self._load(
            entry, [part for part in entry["parts"] if _partition_value(part) in labels]
        )

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Commit all changes in the block atomically on exit, or roll them back if it raises."""
        if self._writing:
            yield
            return
        previous_manifest, self._writing = copy.deepcopy(self._manifest), True
        try:
            self._manifest["version"] += 1
            yield
            manifest_path = self._manifests / f"{self._manifest['version']:010d}.json"
            manifest_path.publish_text(json.dumps(self._manifest, indent=1))
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._writing = False

    def replace(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._write(name, rows, {"format": file_format, "parts": {}})

    def replace_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables concurrently in a single commit."""
        with self.commit():
            run_concurrently(
                self.spark, *(partial(self.replace, *table) for table in tables.items())
            )

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_expr: Column, dealt: bool = False
    ) -> None:
        """Partition by ``partition_expr`` and overwrite only the partitions present in ``rows``.

        Partition values must be plain strings. Set ``dealt`` to skip the rebalance shuffle when the
        rows are already distributed so that each task holds few partition values.
        """
        output_df = rows.withColumn("partition", partition_expr)
        if not dealt:
            output_df = output_df.hint("rebalance", "partition")
        with self.commit():
            part_dir = self._new_part(name)
            output_df.write.partitionBy("partition").parquet(
                f"{self.folder}/{part_dir}"
            )
            written_df = self.spark.read.schema(output_df.schema).parquet(
                f"{self.folder}/{part_dir}"
            )
            row_counts = dict(written_df.groupBy("partition").count().collect())
            old_parts = self._entry(name)["parts"] if name in self else {}
            parts = {
                part: count
                for part, count in old_parts.items()
                if _partition_value(part) not in row_counts
            }
            parts |= {
                f"{part_dir}/partition={value}": count
                for value, count in row_counts.items()
            }
            schema = rows.schema.jsonValue()
            self._manifest["tables"][name] = {
                "format": "parquet",
                "schema": schema,
                "parts": parts,
            }

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table, creating it if needed, and return the written rows."""
        if name not in self:
            return self.replace(name, rows)
        with self.commit():
            self._merge_small_parts(name)
            return self._write(name, rows, self._entry(name))

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like ``append``, but replace existing rows with matching ``keys``, which must be unique in ``rows``."""
        with self.commit():
            written_df = self.append(name, rows)
            self._entry(name)["keys"] = list(keys)
        return written_df

    def note(self, name: str, value: Any) -> None:
        """Store a small JSON value in the manifest. Dates are serialized as ISO strings."""
        with self.commit():
            self.notes[name] = json.loads(json.dumps(value, default=str))

    def report(self, name: str, metrics: dict[str, Any]) -> None:
        """Store metrics in the manifest and log them."""
        self.note(name, metrics)
        log.info("%s: %s", name, self.notes[name])

    def report_removed(self, name: str, rows_in: int) -> None:
        """Report the input, removed and kept row counts for the table's most recent write."""
        rows_kept = self.rows_written(name)
        self.report(
            name,
            {
                "rows_in": rows_in,
                "rows_removed": rows_in - rows_kept,
                "rows_kept": rows_kept,
            },
        )

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise MissingInputError(f"{self.folder} holds no table '{name}'")
        return self._manifest["tables"][name]

    def _write(self, name: str, rows: DataFrame, entry: dict[str, Any]) -> DataFrame:
        schema = entry.get("schema") or rows.schema.jsonValue()
        observation = Observation()
        rows = rows.select(*StructType.fromJson(schema).names)
        writer = rows.observe(observation, F.count("*").alias("rows")).write.format(
            entry["format"]
        )
        with self.commit():
            part = self._new_part(name)
            writer.options(**_WRITE_OPTIONS[entry["format"]]).save(
                f"{self.folder}/{part}"
            )
            parts = {**entry["parts"], part: observation.get["rows"]}
            self._manifest["tables"][name] = {**entry, "schema": schema, "parts": parts}
        log.info("wrote %d rows to %s/%s", self.rows_written(name), self.folder, part)
        return self._load(self._entry(name), [part])

    def _new_part(self, name: str) -> str:
        return f"{name}/v{self._manifest['version']}-{uuid4().hex[:12]}"

    def _merge_small_parts(self, name: str) -> None:
        """Compact small recent parts into one.

        Compaction starts at the first part with no more rows than all newer parts combined, which
        limits write amplification.
        """
        entry = self._entry(name)
        parts = list(entry["parts"])
        row_counts = list(entry["parts"].values())
        start = next(
            (
                i
                for i, count in enumerate(row_counts[:-1])
                if count <= sum(row_counts[i + 1 :])
            ),
            None,
        )
        if len(parts) >= MAX_PARTS and start is not None:
            retained_parts = dict(zip(parts[:start], row_counts))
            self._write(
                name,
                self._current_rows(entry, parts[start:]),
                {**entry, "parts": retained_parts},
            )

    def _current_rows(self, entry: dict[str, Any], parts: list[str]) -> DataFrame:
        if "keys" not in entry or len(parts) < 2:
            return self._load(entry, parts)
        keys, (base_part, *delta_parts) = entry["keys"], parts
        batch_dfs = (
            self._load(entry, [part]).withColumn("_batch", F.lit(batch_index))
            for batch_index, part in enumerate(delta_parts)
        )
        updates_df = last_per_key(
            reduce(DataFrame.union, batch_dfs), keys, ["_batch"]
        ).drop("_batch")
        unchanged_df = join_null_safe(
            self._load(entry, [base_part]), updates_df, keys, "left_anti"
        )
        return unchanged_df.unionByName(updates_df)

    def _load(self, entry: dict[str, Any], parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        reader = reader.format(entry["format"]).options(
            **_READ_OPTIONS[entry["format"]]
        )
        return reader.load([f"{self.folder}/{part}" for part in parts])


def _partition_value(part: str) -> str:
    return part.rpartition("=")[2]
