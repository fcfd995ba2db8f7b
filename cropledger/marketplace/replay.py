"""Replay the request log so that each request sees exactly the writes that precede it.

Each request gets a sequence number, ``step``, and each row records its ``created_step`` (0 for
pre-existing rows). Each table then depends only on tables resolved before it, and each read
becomes a join or a running aggregate over steps.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.functions.text import strip
from cropledger.marketplace import calls as api
from cropledger.marketplace import forms, new_ids, reads, refusals, writes
from cropledger.marketplace.calls import ARRIVAL_ORDER, matches_endpoint
from cropledger.marketplace.forms import Form
from cropledger.marketplace.phones import settle_claims
from cropledger.marketplace.price_lists import get_price_rank_ranges
from cropledger.marketplace.reads import BUYER_FILTERS, PLACE_FILTERS
from cropledger.operators.lookup import LookupTable
from cropledger.operators.ordering import (
    with_preceding_max,
    with_row_number,
    with_preceding_sum,
)
from cropledger.schemas import CONTACT_FIELDS, TABLE_SCHEMAS
from cropledger.sources.scratch import materialize
from cropledger.sources.store import Store

FARMER_WRITES = ("create_farmer", "update_farmer")

_ANSWER_DETAILS = {
    "error_fields": "string",
    "entity_id": "bigint",
    "result_rows": "bigint",
    "answer": "string",
}


def assign_steps(requests: DataFrame) -> DataFrame:
    """Add ``step``, numbering the requests from 1 in the order they take effect."""
    return with_row_number(requests, [], ARRIVAL_ORDER, "step")


def replay_farmer_writes(
    requests: DataFrame, farmers: DataFrame, new_ids_known: bool
) -> DataFrame:
    """Resolve the ``outcome`` of each farmer write under the unique phone constraint.

    ``requests`` must be numbered by ``assign_steps``. Created farmers are assigned a
    ``farmer_id``, which later updates can reference only if ``new_ids_known`` is true.
    """
    max_id = writes.get_max_id(farmers, "farmer_id")
    is_registration = matches_endpoint("create_farmer")
    holdings = farmers.select(
        F.col("farmer_id").alias("owner"), strip("phone").alias("phone")
    )
    owner_lookup = LookupTable.stored(
        farmers.select("farmer_id", F.col("farmer_id").alias("owner"))
    )
    requests = requests.select(*ARRIVAL_ORDER, "step", "endpoint", "farmer_id", "body")
    requests = owner_lookup.join(requests, ["farmer_id"], "left", identity=["step"])
    # Until ids are assigned, each registration identifies its farmer by a temporary surrogate key.
    owner = F.when(is_registration, F.col("step") + max_id).otherwise(F.col("owner"))
    validated = materialize(
        forms.validate(requests, forms.FARMER_FORM)
        .withColumn("owner", owner)
        .drop("body")
    )

    # New ids and outcomes depend on each other, so iterate to a fixed point, as for phone claims.
    # Usually no update references a new id.
    new_id_updates = validated.filter(
        ~is_registration & forms.is_valid() & (F.col("farmer_id") > max_id)
    )
    linked_requests = validated
    links = new_id_updates.selectExpr("step", "step AS registered").limit(0)
    while True:
        outcomes, ids = _resolve_farmer_writes(linked_requests, holdings, max_id)
        if not new_ids_known:
            return outcomes
        mismatch_step = new_ids.find_first_mismatch(
            links, new_ids.link_updates_to_registrations(new_id_updates, ids)
        )
        if mismatch_step is None:
            return outcomes
        ids = new_ids.correct_farmer_ids(
            materialize(outcomes), farmers, max_id, mismatch_step
        )
        links = new_ids.link_updates_to_registrations(new_id_updates, ids)
        owner = F.coalesce("owner", F.col("registered") + max_id)
        linked_requests = validated.join(links, "step", "left").withColumn(
            "owner", owner
        )


def _resolve_farmer_writes(
    requests: DataFrame, holdings: DataFrame, max_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with outcomes, and the ``new_id`` of each successful registration."""
    is_registration = matches_endpoint("create_farmer")
    claims = requests.filter(forms.is_valid() & F.col("owner").isNotNull())
    resolved_claims = settle_claims(
        claims.select("step", "owner", strip("phone").alias("phone")), holdings
    )
    registrations = resolved_claims.filter(
        F.col("granted") & (F.col("owner") == F.col("step") + max_id)
    )
    ids = new_ids.assign_farmer_ids(registrations, max_id)
    outcome = (
        F.when(~forms.is_valid(), api.VALIDATION_ERROR)
        .when(F.col("owner").isNull(), api.NOT_FOUND)
        .when(
            F.col("granted"),
            F.when(is_registration, api.CREATED).otherwise(api.UPDATED),
        )
        .otherwise(
            F.when(is_registration, api.DUPLICATE_RESOURCE).otherwise(
                api.DATABASE_ERROR
            )
        )
    )
    conflict_field = F.when(F.col("owner").isNull(), "farmer_id").when(
        ~F.col("granted"), "phone"
    )
    outcomes = (
        requests.join(resolved_claims.select("step", "granted"), "step", "left")
        .join(ids, "step", "left")
        .select(
            *ARRIVAL_ORDER,
            "step",
            "endpoint",
            outcome.alias("outcome"),
            F.coalesce("error_fields", conflict_field).alias("error_fields"),
            "incomplete",
            F.when(is_registration, F.col("new_id"))
            .otherwise(F.col("farmer_id"))
            .alias("farmer_id"),
            *CONTACT_FIELDS,
        )
    )
    return outcomes, ids


class LogReplay:
    """A single replay of a full request log, writing the result tables and responses to ``store``."""

    def __init__(
        self, requests: DataFrame, tables: Mapping[str, DataFrame], store: Store
    ):
        self._calls = materialize(assign_steps(requests.dropDuplicates(["request_id"])))
        self._stored = tables
        self._store = store
        self._ever: dict[str, DataFrame] = {}
        self._answers: list[DataFrame] = []

    def run(self) -> DataFrame:
        """Return each request's ``outcome``, ``error_fields`` and ``entity_id``. Reads also get
        ``result_rows`` and ``answer``: the row as JSON, or the key of a search's stored results.
        """
        with self._store.commit():
            self._write_and_get()
            for name in ("markets", "market_prices"):
                self._store.replace(name, self._stored[name])
            self._list_markets()
            self._list_buyers()
            self._list_prices()
            return self._store.replace(
                "answers", self._all_answers().drop("incomplete")
            )

    def refused(self) -> DataFrame:
        """Return the requests ``run`` rejects, with reasons. Searches are validated but not run."""
        with self._store.commit():
            self._write_and_get()
        searches = self._checked("list_markets", "list_buyers", "get_market_prices")
        self._answer(searches, error_fields="error_fields")
        return refusals.explain_rejections(self._all_answers())

    def _write_and_get(self) -> None:
        self._write_and_get_farmers()
        for form in (forms.BUYER_FORM, forms.REQUIREMENT_FORM, forms.PRODUCE_FORM):
            self._insert(form)
        self._delete_produce()
        for name in ("buyers", "buyer_requirements"):
            self._store.replace(name, self._ever[name].select(*TABLE_SCHEMAS[name]))
        buyers = self._ever["buyers"].withColumn("verified", reads.is_verified())
        self._get("get_buyer", "buyers", buyers.withColumn("deleted_step", F.lit(None)))
        self._get("get_produce", "produce", self._ever["produce"])

    def _all_answers(self) -> DataFrame:
        """Union all responses, treating a request without one as sent to an unknown endpoint."""
        all_requests = self._calls.select("request_id", "step", "endpoint")
        responses = all_requests.join(
            reduce(DataFrame.union, self._answers), "request_id", "left"
        )
        error_fields = F.when(F.isnull("outcome"), "endpoint").otherwise(
            F.col("error_fields")
        )
        return responses.withColumn("error_fields", error_fields).fillna(
            {"outcome": api.NOT_FOUND}
        )

    def _write_and_get_farmers(self) -> None:
        farmers = self._stored["farmers"]
        outcomes = materialize(
            replay_farmer_writes(self._to(*FARMER_WRITES), farmers, True)
        )
        self._answer(outcomes, error_fields="error_fields", entity_id="farmer_id")
        self._remember(forms.FARMER_FORM, outcomes)
        updated_farmers = writes.apply_changes(
            farmers, writes.get_latest_changes(outcomes)
        )
        self._store.replace("farmers", updated_farmers.select(*farmers.columns))

        version = F.struct("step", _to_json(farmers.columns).alias("row")).alias(
            "version"
        )
        applied = outcomes.filter(F.col("outcome").isin(api.CREATED, api.UPDATED))
        versions = farmers.withColumn("step", F.lit(0)).union(
            applied.select(*farmers.columns, "step")
        )
        requests = self._to("get_farmer").select("farmer_id", "step", "request_id")
        timeline = versions.select("farmer_id", "step", version).unionByName(
            requests, allowMissingColumns=True
        )
        as_of_versions = with_preceding_max(
            timeline, ["farmer_id"], F.col("version"), "seen"
        )
        lookups = as_of_versions.dropna(subset="request_id").withColumn(
            "row", F.col("seen.row")
        )
        self._answer_lookups(lookups, "farmer_id", invalid=F.lit(False))

    def _insert(self, form: Form) -> None:
        requests = self._to(form.endpoint).select(*ARRIVAL_ORDER, "step", "body")
        validated = materialize(forms.validate(requests, form).drop("body"))
        existing = self._stored[form.table]
        reference = self._ever[form.parent] if form.parent else existing
        last_id = writes.get_max_id(existing, form.id_column)
        outcomes = materialize(
            writes.resolve_inserts(validated, form, reference, last_id)
        )
        self._answer(outcomes, error_fields="error_fields", entity_id=form.id_column)
        self._remember(form, outcomes)

    def _remember(self, form: Form, outcomes: DataFrame) -> None:
        """Record the table's existing and newly created rows, each with its ``created_step``."""
        existing = self._stored[form.table].withColumn("created_step", F.lit(0))
        self._ever[form.table] = existing.union(
            writes.created_rows(outcomes, form, "step")
        )

    def _delete_produce(self) -> None:
        requests = self._to("delete_produce").select(
            *ARRIVAL_ORDER, "step", "produce_id"
        )
        outcomes = materialize(
            writes.resolve_deletes(requests, self._ever["produce"], "produce_id")
        )
        is_deleted = F.col("outcome") == api.DELETED
        self._answer(
            outcomes,
            error_fields=F.when(~is_deleted, "produce_id"),
            entity_id="produce_id",
        )
        deletions = outcomes.filter(is_deleted).select(
            "produce_id", F.col("step").alias("deleted_step")
        )
        self._ever["produce"] = self._ever["produce"].join(
            deletions, "produce_id", "left"
        )
        remaining = self._ever["produce"].filter(F.col("deleted_step").isNull())
        self._store.replace("produce", remaining.select(*TABLE_SCHEMAS["produce"]))

    def _get(self, endpoint: str, table: str, rows: DataFrame) -> None:
        id_column = api.ID_COLUMNS[table]
        step = F.col("step")
        invalid = api.is_invalid_id(id_column)
        exists_at_step = (F.col("created_step") < step) & (
            step <= F.coalesce("deleted_step", step)
        )
        requests = self._to(endpoint).select("request_id", step, id_column)
        row_json = F.when(
            exists_at_step & ~invalid, _to_json(list(TABLE_SCHEMAS[table]))
        )
        lookups = LookupTable.stored(rows).join(
            requests, [id_column], "left", identity=["step"]
        )
        self._answer_lookups(lookups.withColumn("row", row_json), id_column, invalid)

    def _list_markets(self) -> None:
        requests = self._checked("list_markets")
        results = reads.search_markets(requests, self._stored["markets"])
        result_counts = (
            self._store.replace("market_lists", results).groupBy(*PLACE_FILTERS).count()
        )
        searches = requests.select("*", *reads.parse_search_filters(PLACE_FILTERS))
        with_counts = LookupTable.derived(result_counts).join(
            searches, PLACE_FILTERS, "left", identity=["step"]
        )
        self._answer_lists(with_counts, PLACE_FILTERS)

    def _list_buyers(self) -> None:
        """Store each distinct search's results once; a request sees those with a lower ``step``."""
        requests = self._checked("list_buyers")
        buyer_commodities = (
            self._ever["buyer_requirements"]
            .groupBy("buyer_id", "commodity")
            .agg(F.min("created_step").alias("wanted_step"))
        )
        results = reads.match_buyers(
            requests, self._ever["buyers"], buyer_commodities
        ).select(
            *BUYER_FILTERS,
            "buyer_id",
            F.greatest("created_step", "wanted_step").alias("step"),
        )
        grouped_results = self._store.replace("buyer_lists", results).groupBy(
            *BUYER_FILTERS, "step"
        )
        timeline = grouped_results.agg(F.count("*").alias("added")).unionByName(
            requests.select("*", *reads.parse_search_filters(BUYER_FILTERS)),
            allowMissingColumns=True,
        )
        with_counts = with_preceding_sum(
            timeline, BUYER_FILTERS, F.col("added"), "count"
        )
        self._answer_lists(with_counts.dropna(subset="request_id"), BUYER_FILTERS)

    def _list_prices(self) -> None:
        """Store each requested price series once; a request references a rank range within it."""
        requests = self._checked("get_market_prices")
        valid_requests = requests.filter(F.col("outcome") == api.OK)
        ranked, rank_ranges = get_price_rank_ranges(
            valid_requests, self._stored["market_prices"]
        )
        self._store.replace(
            "price_lists", ranked.select("series_rank", *TABLE_SCHEMAS["market_prices"])
        )
        result_ranges = rank_ranges.selectExpr(
            "request_id",
            "commodity",
            "skipped + 1 AS first_rank",
            "last_rank",
            "last_rank - skipped AS count",
        )
        key_columns = ["market_id", "commodity", "first_rank", "last_rank"]
        self._answer_lists(
            requests.join(result_ranges, "request_id", "left"), key_columns
        )

    def _to(self, *endpoints: str) -> DataFrame:
        return self._calls.filter(matches_endpoint(*endpoints))

    def _checked(self, *endpoints: str) -> DataFrame:
        validated = reads.validate_searches(
            self._to(*endpoints), self._stored["markets"]
        )
        return refusals.prepare_search_outcomes(validated)

    def _answer_lookups(
        self, lookups: DataFrame, id_column: str, invalid: Column
    ) -> None:
        is_found = F.col("row").isNotNull()
        outcome = F.when(is_found, api.FOUND).when(invalid, api.VALIDATION_ERROR)
        self._answer(
            lookups.withColumn("outcome", outcome.otherwise(api.NOT_FOUND)),
            error_fields=F.when(~is_found, id_column),
            entity_id=id_column,
            result_rows=F.when(is_found, 1),
            answer="row",
        )

    def _answer_lists(self, searches: DataFrame, key_columns: list[str]) -> None:
        is_ok = F.col("outcome") == api.OK
        self._answer(
            searches,
            error_fields="error_fields",
            result_rows=F.when(is_ok, F.coalesce("count", F.lit(0))),
            answer=F.when(is_ok, _to_json(key_columns)),
        )

    def _answer(self, outcomes: DataFrame, **details: Column | str) -> None:
        detail_columns = (
            F.coalesce(details.get(name, F.lit(None))).cast(data_type).alias(name)
            for name, data_type in _ANSWER_DETAILS.items()
        )
        incomplete = (
            F.col("incomplete") if "incomplete" in outcomes.columns else F.lit(False)
        )
        base_columns = ("request_id", "outcome", incomplete.alias("incomplete"))
        self._answers.append(outcomes.select(*base_columns, *detail_columns))


def _to_json(columns: list[str]) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
