"""Batch processing of lookup and search requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.functions.text import is_blank, null_to_empty
from cropledger.marketplace import calls as api
from cropledger.marketplace.price_lists import parse_date_bounds
from cropledger.operators.columns import alias_columns
from cropledger.operators.lookup import LookupTable
from cropledger.operators.ordering import with_row_number
from cropledger.schemas import REQUEST_ID

PLACE_FILTERS = ["filter_district", "filter_state"]
BUYER_FILTERS = [*PLACE_FILTERS, "filter_commodity", "filter_verified"]


def lookup_by_id(
    requests: DataFrame, table: DataFrame, id_column: str, check_id: bool = True
) -> DataFrame:
    """Return each request's ``outcome`` and matching row. ``check_id`` rejects ids below 1."""
    is_invalid = api.is_invalid_id(id_column) if check_id else F.lit(False)
    valid_rows = table.filter(~is_invalid).withColumn("outcome", F.lit(api.FOUND))
    error_outcome = F.when(is_invalid, api.VALIDATION_ERROR).otherwise(api.NOT_FOUND)
    requested_ids = requests.select("request_id", id_column)
    joined = LookupTable.stored(valid_rows).join(
        requested_ids, [id_column], "left", identity=REQUEST_ID
    )
    value_columns = [name for name in table.columns if name != id_column]
    outcome = F.coalesce("outcome", error_outcome).alias("outcome")
    return joined.select("request_id", id_column, outcome, *value_columns)


def is_verified() -> Column:
    """Convert a buyer's stored ``verified`` value (0, 1 or null) to the API's boolean flag."""
    return F.coalesce("verified", F.lit(0)) != 0


def parse_search_filters(filter_names: list[str]) -> list[Column]:
    """Return a search request's parameters as the named filter columns, with '' as the wildcard."""
    params = {
        name: F.col("args")[name.removeprefix("filter_")] for name in BUYER_FILTERS
    }
    params["filter_verified"] = _parse_verified_param()
    return [null_to_empty(params[name]).alias(name) for name in filter_names]


def search_markets(requests: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the matching markets for each distinct search, ranked newest first."""
    searches = LookupTable.derived(
        requests.select(*parse_search_filters(PLACE_FILTERS)).distinct()
    )
    matches = searches.join(
        _explode_place_filters(markets), PLACE_FILTERS, identity=["market_id"]
    )
    ranked = with_row_number(matches, PLACE_FILTERS, [F.desc("market_id")], "list_rank")
    return ranked.select(*PLACE_FILTERS, "list_rank", *markets.columns)


def match_buyers(
    requests: DataFrame, buyers: DataFrame, buyer_commodities: DataFrame
) -> DataFrame:
    """Return one row per distinct valid search and matching buyer.

    ``buyer_commodities`` has one row per buyer_id and commodity. Any extra columns are passed
    through, and are null for searches without a commodity filter.
    """
    valid_requests = requests.filter(_buyer_search_error_field().isNull())
    searches = LookupTable.derived(
        valid_requests.select(*parse_search_filters(BUYER_FILTERS)).distinct()
    )
    buyer_commodities = buyer_commodities.filter(F.col("commodity") != "")
    by_commodity = buyers.join(
        buyer_commodities.withColumnRenamed("commodity", "filter_commodity"), "buyer_id"
    )
    candidates = by_commodity.unionByName(
        buyers.withColumn("filter_commodity", F.lit("")), allowMissingColumns=True
    )
    verified = F.when(F.col("verified") == 1, "true").when(
        F.col("verified") == 0, "false"
    )
    candidates = _explode_place_filters(candidates).withColumn(
        "filter_verified", _explode_with_wildcard(verified)
    )
    return searches.join(candidates, BUYER_FILTERS, identity=["buyer_id"])


def search_buyers(
    requests: DataFrame, buyers: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Return the matching buyers for each distinct valid search, ranked newest first."""
    matches = match_buyers(
        requests, buyers, requirements.select("buyer_id", "commodity").distinct()
    )
    output_columns = ["buyer_id", "name", "phone", "verified"]
    matches = matches.withColumn("verified", is_verified()).select(
        *BUYER_FILTERS, *output_columns
    )
    ranked = with_row_number(matches, BUYER_FILTERS, [F.desc("buyer_id")], "list_rank")
    return ranked.select(*BUYER_FILTERS, "list_rank", *output_columns)


def count_buyers_per_offer(
    produce: DataFrame, farmers: DataFrame, buyers: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Return the count and newest id of the matching buyers for each offer.

    A buyer matches if it is verified, is in the farmer's state and has a requirement for the crop.
    Demand is pre-aggregated by state and crop to avoid joining offers to individual buyers.
    """
    demand = (
        requirements.select("buyer_id", F.col("commodity").alias("crop"))
        .distinct()
        .join(
            buyers.filter(F.col("verified") == 1).select("buyer_id", "state"),
            "buyer_id",
        )
        .groupBy("state", "crop")
        .agg(
            F.count("*").alias("buyer_count"),
            F.max("buyer_id").alias("newest_buyer_id"),
        )
    )
    farmer_states = LookupTable.stored(farmers.select("farmer_id", "state"))
    offers = farmer_states.join(produce, ["farmer_id"], "left", identity=["produce_id"])
    matched = LookupTable.derived(demand).join(
        offers, ["state", "crop"], "left", identity=["produce_id"]
    )
    return matched.fillna({"buyer_count": 0}).select(
        "produce_id", "buyer_count", "newest_buyer_id"
    )


def validate_searches(requests: DataFrame, markets: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``error_field`` (the first invalid field) to search or price requests."""
    is_price_request = api.matches_endpoint("get_market_prices")
    error_field = F.when(is_price_request, _price_request_error_field())
    error_field = error_field.when(
        api.matches_endpoint("list_buyers"), _buyer_search_error_field()
    )
    is_unknown_market = is_price_request & F.col("listed").isNull()
    outcome = F.when(error_field.isNotNull(), api.VALIDATION_ERROR).when(
        is_unknown_market, api.NOT_FOUND
    )
    result_columns = {
        "outcome": outcome.otherwise(api.OK),
        "error_field": F.coalesce(error_field, F.when(is_unknown_market, "market_id")),
    }
    market_lookup = LookupTable.stored(
        markets.select("market_id", F.lit(True).alias("listed"))
    )
    joined = market_lookup.join(requests, ["market_id"], "left", identity=REQUEST_ID)
    return joined.select(*requests.columns, *alias_columns(result_columns))


def _explode_place_filters(df: DataFrame) -> DataFrame:
    """Explode each row into the district and state filter combinations it matches (up to four).

    Optional filters can then use an equi-join instead of testing every row against every search.
    """
    by_district = df.withColumn(
        "filter_district", _explode_with_wildcard(F.col("district"))
    )
    return by_district.withColumn(
        "filter_state", _explode_with_wildcard(F.col("state"))
    )


def _explode_with_wildcard(value: Column) -> Column:
    return F.explode(F.array_distinct(F.array(F.lit(""), null_to_empty(value))))


def _parse_verified_param() -> Column:
    """Parse the ``verified`` parameter case-insensitively to 'true' or 'false', otherwise null."""
    raw_value = F.col("args.verified")
    return F.coalesce(
        *(
            F.when(raw_value.rlike(rf"(?i)\A{word}\z"), word)
            for word in ("true", "false")
        )
    )


def _buyer_search_error_field() -> Column:
    return F.when(
        F.col("args.verified").isNotNull() & _parse_verified_param().isNull(),
        "verified",
    )


def _price_request_error_field() -> Column:
    bounds = parse_date_bounds()
    error_field = F.when(api.is_invalid_id("market_id"), "market_id")
    error_field = error_field.when(is_blank("args.commodity"), "commodity")
    for name, parsed_date in bounds.items():
        error_field = error_field.when(
            (F.col("args")[name] != "") & parsed_date.isNull(), name
        )
    return error_field.when(bounds["date_from"] > bounds["date_to"], "date_range")
