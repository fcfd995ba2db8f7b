"""Publish archived price reports to the marketplace's price table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.functions.prices import prices_valid
from cropledger.marketplace.writes import get_max_id
from cropledger.operators.lookup import LookupTable
from cropledger.operators.ordering import with_row_number
from cropledger.schemas import PRICE_COLUMNS, RECORD_ID

# Published prices are unique per market, commodity and date.
_PRICE_KEYS = ["market_id", "commodity", "price_date"]


def resolve_publish_outcomes(
    records: DataFrame, markets: DataFrame, existing_prices: DataFrame
) -> DataFrame:
    """Return each report with its ``market_id`` and ``outcome``: inserted, or why it is skipped."""
    market_keys = ["market", "district", "state"]
    market_ids = (
        markets.withColumnRenamed("market_name", "market")
        .groupBy(*market_keys)
        .agg(F.min("market_id").alias("market_id"))
    )
    reports = records.withColumnRenamed("arrival_date", "price_date")
    reports = LookupTable.derived(market_ids).join(
        reports, market_keys, "left", identity=RECORD_ID
    )
    is_complete = F.col("commodity").isNotNull() & F.col("price_date").isNotNull()
    is_valid = F.coalesce(is_complete & prices_valid(), F.lit(False))

    candidates = reports.filter(is_valid & F.col("market_id").isNotNull()).select(
        *_PRICE_KEYS, "record_id"
    )
    # Aggregate over the union: an anti-join could be pushed down ahead of partial aggregation.
    new_keys = (
        candidates.unionByName(
            existing_prices.select(*_PRICE_KEYS), allowMissingColumns=True
        )
        .groupBy(*_PRICE_KEYS)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.bool_and(F.isnotnull("record_id")).alias("is_free"),
        )
        .filter("is_free")
        .drop("is_free")
    )
    outcome = (
        F.when(~is_valid, "invalid")
        .when(F.col("market_id").isNull(), "unknown_market")
        .when(F.col("first_record_id").isNull(), "present")
        .when(F.col("first_record_id") < F.col("record_id"), "duplicate")
        .otherwise("inserted")
    )
    joined = LookupTable.derived(new_keys).join(
        reports, _PRICE_KEYS, "left", identity=RECORD_ID
    )
    return joined.select(
        "record_id", *_PRICE_KEYS, *PRICE_COLUMNS, outcome.alias("outcome")
    )


def build_new_price_rows(outcomes: DataFrame, existing_prices: DataFrame) -> DataFrame:
    """Convert inserted reports to market_prices rows. Reports have no quantity, so it is null."""
    inserted = with_row_number(
        outcomes.filter("outcome = 'inserted'"), [], ["record_id"], "number"
    )
    return inserted.select(
        (F.col("number") + get_max_id(existing_prices, "price_id")).alias("price_id"),
        *_PRICE_KEYS,
        *PRICE_COLUMNS,
        F.lit(None).cast("double").alias("arrival_quantity"),
        F.lit(None).cast("string").alias("unit"),
    )
