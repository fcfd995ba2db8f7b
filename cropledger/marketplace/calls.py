"""Outcome codes and helpers for the marketplace API request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.operators.lookup import LookupTable
from cropledger.schemas import REQUEST_ID

# Requests are applied in this order.
ARRIVAL_ORDER = ("received_at", "request_id")

CREATED = "CREATED"
UPDATED = "UPDATED"
DELETED = "DELETED"
FOUND = "FOUND"
OK = "OK"
VALIDATION_ERROR = "VALIDATION_ERROR"
NOT_FOUND = "NOT_FOUND"
DUPLICATE_RESOURCE = "DUPLICATE_RESOURCE"
DATABASE_ERROR = "DATABASE_ERROR"

# Primary key column of each marketplace table.
ID_COLUMNS = {
    "farmers": "farmer_id",
    "buyers": "buyer_id",
    "buyer_requirements": "requirement_id",
    "produce": "produce_id",
    "markets": "market_id",
    "market_prices": "price_id",
}


def get_distinct_requests(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Return the requests to the given endpoints, deduplicated by ``request_id``."""
    return requests.filter(matches_endpoint(*endpoints)).dropDuplicates(["request_id"])


def matches_endpoint(*endpoints: str) -> Column:
    """Return whether a request targets one of the given endpoints."""
    return F.col("endpoint").isin(*endpoints)


def is_invalid_id(column: str) -> Column:
    """Return whether the id in a request's path is null or not positive."""
    return F.coalesce(column, F.lit(0)) <= 0


def filter_existing_ids(
    requests: DataFrame, table: DataFrame, id_column: str
) -> DataFrame:
    """Return the requests whose id exists in ``table``.

    In a replay, rows have a ``created_step`` and are visible only to requests with a later
    ``step``.
    """
    step_columns = ["created_step"] if "created_step" in table.columns else []
    id_lookup = LookupTable.stored(table.select(id_column, *step_columns))
    matched = id_lookup.join(requests, [id_column], identity=REQUEST_ID)
    return (matched.filter("created_step < step") if step_columns else matched).select(
        *requests.columns
    )
