"""Serve price history requests for a market, commodity and date range.

Each requested series is ranked once, newest first, so every request maps to a contiguous rank
range. Requests are joined only to the pages of ranks they overlap, which avoids comparing each
request with every price in its series and avoids sorting the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropledger.functions.parsing import parse_iso_date
from cropledger.functions.text import strip
from cropledger.operators.columns import explode_range
from cropledger.operators.lookup import LookupTable
from cropledger.operators.ordering import with_row_number
from cropledger.schemas import REQUEST_ID
from cropledger.sources.scratch import materialize

_SERIES_KEYS = ["market_id", "commodity"]
_PAGE_SIZE = 64

# Sort key (``age``) for prices with a null date, so they sort after all dated prices.
_NULL_DATE_SORT_KEY = 2**30


def parse_date_bounds() -> dict[str, Column]:
    """Parse a request's inclusive date bounds. Unlike body dates, these may not be padded."""
    raw_bounds = {name: F.col("args")[name] for name in ("date_from", "date_to")}
    return {
        name: F.when(text == strip(text), parse_iso_date(text))
        for name, text in raw_bounds.items()
    }


def get_price_histories(valid_requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the prices in each request's date range, with their ``list_rank``.

    Prices with a null date rank last and are returned only for requests without date bounds.
    """
    ranked, rank_ranges = get_price_rank_ranges(valid_requests, prices)
    rank = F.col("series_rank")
    first = F.col("skipped") + 1
    last = F.col("last_rank")
    request_pages = explode_range(
        rank_ranges.filter(first <= last),
        _page_number(first),
        _page_number(last),
        "page",
    )
    joined = LookupTable.stored(ranked).join(
        request_pages, [*_SERIES_KEYS, "page"], identity=REQUEST_ID
    )
    return joined.filter(rank.between(first, last)).select(
        "request_id", (rank - F.col("skipped")).alias("list_rank"), *prices.columns
    )


def get_price_rank_ranges(
    valid_requests: DataFrame, prices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all requested series' prices with ``series_rank``, and each request's rank range.

    A request matches the prices in its series where ``skipped < series_rank <= last_rank``.
    """
    date_from, date_to = parse_date_bounds().values()
    default_age_limit = F.when(date_to.isNull(), _NULL_DATE_SORT_KEY + 1).otherwise(
        _NULL_DATE_SORT_KEY
    )
    requests = valid_requests.select(
        "request_id",
        "market_id",
        strip("args.commodity").alias("commodity"),
        F.coalesce(_descending_date_key(date_to), F.lit(-_NULL_DATE_SORT_KEY)).alias(
            "from_age"
        ),
        F.coalesce(_descending_date_key(date_from) + 1, default_age_limit).alias(
            "below_age"
        ),
    )
    ranked = _rank_requested_series(prices, requests)
    return ranked, _with_rank_range(requests, ranked)


def _rank_requested_series(prices: DataFrame, requests: DataFrame) -> DataFrame:
    requested_series = LookupTable.derived(requests.select(*_SERIES_KEYS).distinct())
    sort_key = F.coalesce(
        _descending_date_key(F.col("price_date")), F.lit(_NULL_DATE_SORT_KEY)
    )
    series_prices = requested_series.join(
        prices, _SERIES_KEYS, identity=["price_id"]
    ).withColumn("age", sort_key)
    ranked = with_row_number(
        series_prices, _SERIES_KEYS, ["age", "price_id"], "series_rank"
    )
    return materialize(ranked.withColumn("page", _page_number(F.col("series_rank"))))


def _with_rank_range(requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """Add ``skipped`` and ``last_rank``: the number of prices newer than each bound."""
    keys = [*_SERIES_KEYS, "age"]
    rank = F.col("series_rank")
    bounds = requests.select(
        *_SERIES_KEYS, F.explode(F.array("from_age", "below_age")).alias("age")
    )
    # The window runs over one row per day, so partition size is bounded by the number of dates.
    running_total = F.sum("prices").over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("age")
    )
    counts = LookupTable.derived(
        ranked.unionByName(bounds, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.count(rank).alias("prices"), F.bool_or(rank.isNull()).alias("is_bound"))
        .withColumn("younger", running_total - F.col("prices"))
        .filter("is_bound")
        .select(*keys, "younger")
    )
    for bound_column, output_column in (
        ("from_age", "skipped"),
        ("below_age", "last_rank"),
    ):
        joined = counts.join(
            requests.withColumn("age", F.col(bound_column)), keys, identity=REQUEST_ID
        )
        requests = joined.withColumnRenamed("younger", output_column).drop("age")
    return requests


def _descending_date_key(date: Column) -> Column:
    """Return a numeric sort key that orders later dates first."""
    return -F.unix_date(date)


def _page_number(rank: Column) -> Column:
    return F.floor(rank / _PAGE_SIZE)
