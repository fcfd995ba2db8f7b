"""Referential integrity and uniqueness checks that a database would enforce with constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.functions.text import strip
from cropledger.marketplace.calls import ID_COLUMNS
from cropledger.operators.lookup import LookupTable

PARENT_TABLES = {
    "produce": "farmers",
    "buyer_requirements": "buyers",
    "market_prices": "markets",
}


def find_orphan_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows whose farmer, buyer or market foreign key is null or has no parent row."""

    def find_orphans(child_table: str) -> DataFrame:
        parent_table = PARENT_TABLES[child_table]
        child_id = ID_COLUMNS[child_table]
        parent_id = ID_COLUMNS[parent_table]
        parent_lookup = LookupTable.stored(tables[parent_table].select(parent_id))
        return parent_lookup.join(
            tables[child_table], [parent_id], "left_anti", identity=[child_id]
        ).select(
            F.lit(child_table).alias("child_table"),
            F.col(child_id).alias("child_id"),
            F.col(parent_id).alias("parent_id"),
        )

    return reduce(DataFrame.union, map(find_orphans, PARENT_TABLES))


def find_duplicate_phones(farmers: DataFrame, buyers: DataFrame) -> DataFrame:
    """Return the accounts that share a trimmed phone number with another of the same type."""

    def select_phones(df: DataFrame, account_type: str) -> DataFrame:
        return df.select(
            F.lit(account_type).alias("account_type"),
            F.col(f"{account_type}_id").alias("account_id"),
            strip("phone").alias("phone"),
        )

    keys = ["account_type", "phone"]
    accounts = (
        select_phones(farmers, "farmer")
        .union(select_phones(buyers, "buyer"))
        .filter("phone != ''")
    )
    phone_counts = accounts.groupBy(*keys).agg(
        F.count("*").alias("holders"), F.min("account_id").alias("first_account_id")
    )
    duplicates = LookupTable.derived(phone_counts.filter("holders > 1")).join(
        accounts, keys, identity=["account_id"]
    )
    return duplicates.select(*accounts.columns, "holders", "first_account_id")
