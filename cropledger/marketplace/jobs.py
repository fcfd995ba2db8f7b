"""Batch jobs that apply and respond to marketplace API requests.

Write jobs maintain a copy of the tables in ``out_dir``. Jobs that share an ``out_dir`` build on
each other's changes. The input tables are never modified.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.marketplace import (
    audits,
    forms,
    publishing,
    reads,
    refusals,
    replay,
    writes,
)
from cropledger.marketplace import calls as api
from cropledger.marketplace.calls import ID_COLUMNS
from cropledger.marketplace.ledger import MarketplaceWriter
from cropledger.marketplace.price_lists import get_price_histories
from cropledger.schemas import get_schema_ddl
from cropledger.sources import database
from cropledger.sources.filesystem import HadoopPath
from cropledger.sources.scratch import materialize
from cropledger.sources.store import Store
from cropledger.sources.tables import has_table, read_price_records, read_table

_REFUSAL = ("request_id", "endpoint", "outcome", "reason", "error_fields", "message")


def register_farmers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate farmer registrations, reject duplicate phones and insert the rest with new ids."""
    return MarketplaceWriter(spark, data_dir, out_dir).insert(forms.FARMER_FORM)


def register_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate buyer registrations, reject duplicate phones and insert the rest as unverified."""
    return MarketplaceWriter(spark, data_dir, out_dir).insert(forms.BUYER_FORM)


def submit_produce(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate produce offers and insert those from existing farmers with new ids."""
    return MarketplaceWriter(spark, data_dir, out_dir).insert(forms.PRODUCE_FORM)


def post_buyer_requirements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate buyer requirements and insert those from existing buyers with new ids."""
    return MarketplaceWriter(spark, data_dir, out_dir).insert(forms.REQUIREMENT_FORM)


def update_farmers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each farmer's latest valid update, and write the rejected requests with reasons."""
    return MarketplaceWriter(spark, data_dir, out_dir).update_farmers()


def delete_produce(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete produce offers by id and return each request's outcome."""
    return MarketplaceWriter(spark, data_dir, out_dir).delete_produce()


def replay_farmer_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay farmer registrations and updates in order, and write the resulting farmers table.

    A phone number can be reused once its owner switches to another. Updates can only reference
    farmers that existed before the replay.
    """
    farmers = read_table(spark, data_dir, "farmers")
    requests = replay.assign_steps(_calls(spark, data_dir, *replay.FARMER_WRITES))
    store = Store(spark, out_dir)
    with store.commit():
        replayed = replay.replay_farmer_writes(requests, farmers, new_ids_known=False)
        outcomes = store.replace("farmer_outcomes", replayed)
        updated_farmers = writes.apply_changes(
            farmers, writes.get_latest_changes(outcomes)
        )
        store.replace("farmers", updated_farmers.select(*farmers.columns))
    return outcomes.select("request_id", "endpoint", "outcome")


def replay_request_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all six tables and every response, with each request seeing all earlier writes."""
    requests = read_table(spark, data_dir, "api_requests")
    return replay.LogReplay(
        requests, _read_all_tables(spark, data_dir), Store(spark, out_dir)
    ).run()


def explain_refused_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every request rejected in a replay, with its error code, failing fields and message.

    The request log is api_requests, unioned with session_requests if that table exists.
    """
    requests = read_table(spark, data_dir, "api_requests")
    if has_table(spark, data_dir, "session_requests"):
        requests = requests.union(read_table(spark, data_dir, "session_requests"))
    rejected = replay.LogReplay(
        requests, _read_all_tables(spark, data_dir), Store(spark)
    ).refused()
    return Store(spark, out_dir).replace("refused_requests", rejected.select(*_REFUSAL))


def snapshot_marketplace_database(
    spark: SparkSession,
    jdbc_url: str,
    out_dir: str | None = None,
    *,
    properties_file: str | None = None,
) -> DataFrame:
    """Take a consistent snapshot of the six live database tables and return a summary of each.

    ``properties_file`` contains a JSON object of connection properties, such as user and password.
    """
    properties = (
        json.loads(HadoopPath(spark, properties_file).read_text())
        if properties_file
        else {}
    )
    store = Store(spark, out_dir)
    database.snapshot(database.Database(spark, jdbc_url, properties), ID_COLUMNS, store)

    def summarize_table(table: str) -> DataFrame:
        return database.fingerprint(store.read(table)).select(
            F.lit(table).alias("table_name"),
            "*",
            F.lit(get_schema_ddl(table)).alias("table_schema"),
        )

    return reduce(DataFrame.union, map(summarize_table, ID_COLUMNS))


def lookup_farmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the farmer for each request by id."""
    requests = _calls(spark, data_dir, "get_farmer")
    farmers = read_table(spark, data_dir, "farmers")
    return reads.lookup_by_id(requests, farmers, "farmer_id", check_id=False)


def lookup_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the buyer for each request by id."""
    buyers = read_table(spark, data_dir, "buyers").withColumn(
        "verified", reads.is_verified()
    )
    return reads.lookup_by_id(_calls(spark, data_dir, "get_buyer"), buyers, "buyer_id")


def lookup_produce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the produce offer for each request by id, with its harvest date as an ISO string."""
    produce = read_table(spark, data_dir, "produce")
    formatted = produce.withColumn("harvest_date", F.col("harvest_date").cast("string"))
    return reads.lookup_by_id(
        _calls(spark, data_dir, "get_produce"), formatted, "produce_id"
    )


def list_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each distinct market search, optionally filtered by district and state."""
    searches = read_table(spark, data_dir, "api_requests").filter(
        api.matches_endpoint("list_markets")
    )
    return reads.search_markets(searches, read_table(spark, data_dir, "markets"))


def search_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each distinct buyer search by location, verification status and required commodity."""
    return reads.search_buyers(
        read_table(spark, data_dir, "api_requests").filter(
            api.matches_endpoint("list_buyers")
        ),
        read_table(spark, data_dir, "buyers"),
        read_table(spark, data_dir, "buyer_requirements"),
    )


def market_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each requested price history by market and commodity, and write rejected requests."""
    requests = _calls(spark, data_dir, "get_market_prices")
    validated = materialize(
        reads.validate_searches(requests, read_table(spark, data_dir, "markets"))
    )
    is_ok = F.col("outcome") == api.OK
    rejected = refusals.explain_rejections(
        refusals.prepare_search_outcomes(validated)
    ).select(*_REFUSAL)
    Store(spark, out_dir).replace("refused_price_requests", rejected)
    return get_price_histories(
        validated.filter(is_ok), read_table(spark, data_dir, "market_prices")
    )


def check_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the parameters of price requests and buyer searches, reporting the first error."""
    requests = _calls(spark, data_dir, "get_market_prices", "list_buyers")
    validated = reads.validate_searches(
        requests, read_table(spark, data_dir, "markets")
    )
    return validated.select("request_id", "endpoint", "outcome", "error_field")


def buyers_for_produce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for every offer, the verified buyers in the farmer's state who want the crop."""
    table_names = ("produce", "farmers", "buyers", "buyer_requirements")
    return reads.count_buyers_per_offer(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers, requirements and prices whose farmer, buyer or market does not exist."""
    return audits.find_orphan_records(_read_all_tables(spark, data_dir))


def duplicate_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored farmers and buyers with duplicate phone numbers after trimming whitespace."""
    farmers, buyers = (
        read_table(spark, data_dir, name) for name in ("farmers", "buyers")
    )
    return audits.find_duplicate_phones(farmers, buyers)


def load_market_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill prices from archived reports for the markets and dates that have no price yet.

    The job is idempotent: a rerun finds those prices already present and appends nothing.
    """
    writer = MarketplaceWriter(spark, data_dir, out_dir)
    existing_prices = writer.table("market_prices")
    records = read_price_records(spark, data_dir)
    resolved = publishing.resolve_publish_outcomes(
        records, writer.table("markets"), existing_prices
    )
    with writer.store.commit():
        outcomes = writer.store.replace("publication_outcomes", resolved)
        writer.append(
            "market_prices", publishing.build_new_price_rows(outcomes, existing_prices)
        )
    return outcomes.select("record_id", "market_id", "outcome")


def _calls(spark: SparkSession, data_dir: str, *endpoints: str) -> DataFrame:
    return api.get_distinct_requests(
        read_table(spark, data_dir, "api_requests"), *endpoints
    )


def _read_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ID_COLUMNS}
