"""Persisted copy of the marketplace tables that tracks which API requests have been applied."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.marketplace import calls as api
from cropledger.marketplace import forms, refusals, writes
from cropledger.marketplace.forms import Form
from cropledger.schemas import TABLE_SCHEMAS
from cropledger.sources.scratch import materialize
from cropledger.sources.store import Store
from cropledger.sources.tables import read_table


class MarketplaceWriter:
    """Applies the API requests in ``data_dir`` to a copy of its tables in ``out_dir``.

    Tables are copied on first write. Changes and request outcomes are committed together, so
    reruns and restarts are idempotent.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.store = Store(spark, out_dir)
        self._input = cache(partial(read_table, spark, data_dir))

    def table(self, name: str) -> DataFrame:
        """Return the table's current rows."""
        return self.store.read(name) if name in self.store else self._input(name)

    def insert(self, form: Form) -> DataFrame:
        """Apply pending requests to the form's endpoint and return all outcomes to date."""
        validated = materialize(forms.validate(self._new_calls(form.endpoint), form))
        reference = self.table(form.parent or form.table)
        resolved = writes.resolve_inserts(
            validated, form, reference, self._last_id(form.table)
        )
        output_columns = [
            "request_id",
            "outcome",
            "error_fields",
            form.id_column,
            *form.field_names,
        ]
        with self.store.commit():
            outcomes = self._record(form.endpoint, resolved)
            self.append(form.table, writes.created_rows(outcomes, form))
        return self._outcomes(form.endpoint).select(*output_columns)

    def update_farmers(self) -> DataFrame:
        """Apply pending updates and return each farmer with the request that last modified it."""
        farmers = self.table("farmers")
        validated = forms.validate(
            self._new_calls("update_farmer", "farmer_id"), forms.FARMER_FORM
        )
        with self.store.commit():
            new_outcomes = self._record(
                "update_farmer", writes.resolve_updates(validated, farmers)
            )
            # Include earlier outcomes: a late-arriving request may be older than an applied one.
            changes = writes.get_latest_changes(self._outcomes("update_farmer"))
            affected_ids = new_outcomes.select("farmer_id").distinct()
            self.upsert_farmers(changes.join(affected_ids, "farmer_id", "left_semi"))
        return writes.apply_changes(farmers, changes)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows with new ids to a table."""
        with self.store.commit():
            self._copy_once(name)
            self.store.append(name, df)

    def upsert_farmers(self, df: DataFrame) -> None:
        """Upsert rows into the farmers table, keyed on ``farmer_id``."""
        with self.store.commit():
            self._copy_once("farmers")
            self.store.upsert(
                "farmers", df.select(*TABLE_SCHEMAS["farmers"]), ["farmer_id"]
            )

    def delete_produce(self) -> DataFrame:
        """Apply pending delete requests and return all outcomes to date."""
        produce = self.table("produce")
        requests = self._new_calls("delete_produce", "produce_id")
        resolved = writes.resolve_deletes(requests, produce, "produce_id")
        with self.store.commit():
            outcomes = self.store.append(
                "delete_produce_outcomes",
                resolved.select("request_id", "produce_id", "outcome"),
            )
            self.store.note("produce_last_id", self._last_id("produce"))
            deleted = outcomes.filter(F.col("outcome") == api.DELETED)
            self.store.replace(
                "produce", produce.join(deleted, "produce_id", "left_anti")
            )
        return self._outcomes("delete_produce")

    def _last_id(self, name: str) -> int:
        """Return the highest id ever assigned, even if its row has since been deleted."""
        max_id = writes.get_max_id(self.table(name), api.ID_COLUMNS[name])
        return max(max_id, self.store.notes.get(f"{name}_last_id", max_id))

    def _new_calls(self, endpoint: str, *path_ids: str) -> DataFrame:
        all_requests = self._input("api_requests")
        requests = api.get_distinct_requests(all_requests, endpoint).select(
            *api.ARRIVAL_ORDER, *path_ids, "body"
        )
        if f"{endpoint}_outcomes" not in self.store:
            return requests
        return requests.join(self._outcomes(endpoint), "request_id", "left_anti")

    def _outcomes(self, endpoint: str) -> DataFrame:
        return self.store.read(f"{endpoint}_outcomes")

    def _record(self, endpoint: str, resolved: DataFrame) -> DataFrame:
        outcomes = self.store.append(f"{endpoint}_outcomes", resolved)
        rejected = refusals.explain_rejections(outcomes).select(
            *refusals.REJECTION_COLUMNS
        )
        self.store.append(f"{endpoint}_rejected", rejected)
        return outcomes

    def _copy_once(self, name: str) -> None:
        if name not in self.store:
            self.store.replace(name, self.table(name))
