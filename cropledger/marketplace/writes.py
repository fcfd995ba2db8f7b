"""Resolve batches of inserts, updates or deletes as if they were processed sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.functions.text import strip
from cropledger.marketplace import calls as api
from cropledger.marketplace.calls import ARRIVAL_ORDER, ID_COLUMNS, filter_existing_ids
from cropledger.marketplace.forms import Form, is_valid
from cropledger.operators.keyed import first_per_key, last_per_key
from cropledger.operators.lookup import LookupTable
from cropledger.operators.ordering import with_row_number
from cropledger.schemas import CONTACT_FIELDS, REQUEST_ID, TABLE_SCHEMAS

# Default values for new rows, for columns that are not part of any form.
_COLUMN_DEFAULTS = {"verified": 0}


def get_max_id(table: DataFrame, id_column: str) -> int:
    """Return the highest existing ID, or 0 if the table is empty."""
    return table.agg(F.max(id_column)).first()[0] or 0


def resolve_inserts(
    validated_df: DataFrame, form: Form, reference_df: DataFrame, max_id: int
) -> DataFrame:
    """Add an ``outcome`` to each validated insert request.

    Only accepted requests keep their field values and get an ID. ``reference_df`` is the form's
    parent table or, for accounts, the target table. ``validated_df`` is read twice and should be
    materialized.
    """
    valid_df = validated_df.filter(is_valid()).drop("body", "faults")
    if form.parent:
        conflict = api.NOT_FOUND
        conflict_field = ID_COLUMNS[form.parent]
        accepted_df = filter_existing_ids(valid_df, reference_df, conflict_field)
    else:
        conflict = api.DUPLICATE_RESOURCE
        conflict_field = "phone"
        accepted_df = _deduplicate_by_phone(
            valid_df.select(*ARRIVAL_ORDER, *form.field_names), reference_df
        )
    numbered_df = with_row_number(
        accepted_df.select(*ARRIVAL_ORDER, *form.field_names),
        [],
        ARRIVAL_ORDER,
        "number",
    )
    new_id = F.col("number") + max_id
    created_df = numbered_df.select(
        "request_id", new_id.alias(form.id_column), *form.field_names
    )

    is_created = F.col(form.id_column).isNotNull()
    outcome = F.when(is_created, api.CREATED).when(is_valid(), conflict)
    outcome_columns = {
        "outcome": outcome.otherwise(api.VALIDATION_ERROR),
        "error_fields": F.when(
            ~is_created, F.coalesce("error_fields", F.lit(conflict_field))
        ),
    }
    requests_df = validated_df.drop(form.id_column, *form.field_names)
    return requests_df.join(created_df, "request_id", "left").withColumns(
        outcome_columns
    )


def created_rows(outcomes_df: DataFrame, form: Form, *extra_columns: str) -> DataFrame:
    """Return the rows created by ``resolve_inserts`` in the target table's schema."""
    defaults = {name: F.lit(value) for name, value in _COLUMN_DEFAULTS.items()}
    created_df = outcomes_df.filter(F.col("outcome") == api.CREATED).withColumns(
        defaults
    )
    return created_df.select(*TABLE_SCHEMAS[form.table], *extra_columns)


def resolve_updates(validated_df: DataFrame, farmers: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each validated farmer update. Phone uniqueness is not checked here."""
    existing_df = farmers.select("farmer_id", F.lit(api.UPDATED).alias("outcome"))
    outcome = F.when(is_valid(), F.coalesce("outcome", F.lit(api.NOT_FOUND)))
    joined_df = LookupTable.stored(existing_df).join(
        validated_df, ["farmer_id"], "left", identity=REQUEST_ID
    )
    outcome_columns = {
        "outcome": outcome.otherwise(api.VALIDATION_ERROR),
        "error_fields": F.coalesce(
            "error_fields", F.when(F.isnull("outcome"), "farmer_id")
        ),
    }
    return joined_df.withColumns(outcome_columns)


def get_latest_changes(outcomes_df: DataFrame) -> DataFrame:
    """Return the latest successful create or update request for each farmer."""
    applied_df = outcomes_df.filter(F.col("outcome").isin(api.CREATED, api.UPDATED))
    return last_per_key(
        applied_df.select("farmer_id", *CONTACT_FIELDS, *ARRIVAL_ORDER),
        ["farmer_id"],
        ARRIVAL_ORDER,
    )


def apply_changes(farmers: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_changes`` into ``farmers``.

    Adds ``last_request_id``, which is null for farmers with no changes.
    """
    updates_df = changes_df.select(
        "farmer_id",
        F.struct(*CONTACT_FIELDS).alias("contact"),
        F.col("request_id").alias("last_request_id"),
    )
    merged_df = farmers.join(updates_df, "farmer_id", "full")
    merged_df = merged_df.withColumn(
        "contact", F.coalesce("contact", F.struct(*CONTACT_FIELDS))
    )
    return merged_df.select("farmer_id", "contact.*", "last_request_id")


def resolve_deletes(
    requests_df: DataFrame, table: DataFrame, id_column: str
) -> DataFrame:
    """Add an ``outcome`` to each delete request. Only the first one per existing row succeeds."""
    matched_df = filter_existing_ids(
        requests_df.filter(~api.is_invalid_id(id_column)), table, id_column
    )
    earliest_df = first_per_key(
        matched_df.select(id_column, *ARRIVAL_ORDER), [id_column], ARRIVAL_ORDER
    )
    deleted_df = earliest_df.select("request_id", F.lit(api.DELETED).alias("outcome"))
    error_outcome = F.when(
        api.is_invalid_id(id_column), api.VALIDATION_ERROR
    ).otherwise(api.NOT_FOUND)
    joined_df = requests_df.join(deleted_df, "request_id", "left")
    return joined_df.withColumn("outcome", F.coalesce("outcome", error_outcome))


def _deduplicate_by_phone(valid_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Keep the earliest request for each phone number that is not already registered.

    Existing accounts have null arrival columns, so they sort before all requests.
    """
    combined_df = valid_df.unionByName(
        accounts_df.select("phone"), allowMissingColumns=True
    )
    earliest_df = first_per_key(
        combined_df.withColumn("digits", strip("phone")), ["digits"], ARRIVAL_ORDER
    )
    return earliest_df.dropna(subset="request_id")
