"""Exact summary statistics for price reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.functions.prices import MAX_NORMAL_PRICE, MIN_NORMAL_PRICE
from cropledger.operators.keyed import join_summaries
from cropledger.operators.ordering import with_row_number
from cropledger.operators.quantiles import Distribution
from cropledger.schemas import NAME_COLUMNS, PRICE_COLUMNS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Quantile levels, in thousandths, used to profile a price distribution including its tails.
TAIL_PERMILLES = (1, 10, 50, 250, 500, 750, 950, 990, 999)

_COVERAGE_COLUMNS = {
    "states": "state",
    "districts": "district",
    "markets": "market",
    "commodities": "commodity",
    "varieties": "variety",
    "grades": "grade",
    "trading_days": "arrival_date",
}


def coverage(reports_df: DataFrame) -> DataFrame:
    """Return one row with the record count, distinct name and date counts, and date and price ranges."""
    return reports_df.agg(
        F.count("*").alias("records"),
        *(
            F.count_distinct(column).alias(name)
            for name, column in _COVERAGE_COLUMNS.items()
        ),
        F.min("arrival_date").alias("first_date"),
        F.max("arrival_date").alias("last_date"),
        F.min("modal_price").alias("min_modal_price"),
        F.max("modal_price").alias("max_modal_price"),
    )


def records_by_year(reports_df: DataFrame) -> DataFrame:
    """Count reports per calendar year, excluding those with a null date."""
    dated_df = reports_df.filter(F.col("arrival_date").isNotNull())
    return dated_df.groupBy(F.year("arrival_date").alias("year")).agg(
        F.count("*").alias("records")
    )


def summarize_distinct_names(reports_df: DataFrame) -> DataFrame:
    """Return the record count and date range for each non-null value of each name column."""
    names_df = reports_df.unpivot(
        ["arrival_date"], list(NAME_COLUMNS), "column_name", "name"
    )
    return (
        names_df.dropna(subset="name")
        .groupBy("column_name", "name")
        .agg(
            F.count("*").alias("records"),
            F.min("arrival_date").alias("first_date"),
            F.max("arrival_date").alias("last_date"),
        )
    )


def describe(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute summary statistics and exact quantiles per numeric column, keyed by ``price_column``."""
    column_stats = (
        F.struct(
            F.lit(column).alias("price_column"),
            F.count(column).alias("records"),
            F.avg(column).alias("mean"),
            F.stddev_samp(column).alias("std_dev"),
            F.min(column).alias("minimum"),
            F.max(column).alias("maximum"),
            F.count_if(F.col(column) < MIN_NORMAL_PRICE).alias("low_records"),
            F.count_if(F.col(column) > MAX_NORMAL_PRICE).alias("high_records"),
        )
        for column in columns
    )
    stats_df = df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
    unpivoted_df = df.unpivot([], list(columns), "price_column", "price")
    keys = ["price_column"]
    quantiles_df = (
        Distribution(unpivoted_df, keys, "price").quantiles(probabilities).drop("mean")
    )
    return join_summaries(stats_df, quantiles_df, keys).select(
        *keys,
        *("records", "mean", "std_dev", "minimum"),
        *probabilities,
        *("maximum", "low_records", "high_records"),
    )


def describe_prices(reports_df: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of each price column."""
    return describe(reports_df, PRICE_COLUMNS, QUARTILES).drop(
        "low_records", "high_records"
    )


def describe_tails(reports_df: DataFrame) -> DataFrame:
    """Return one row with modal price statistics, tail quantiles and out-of-range counts."""
    probabilities = {f"q{permille:03d}": permille / 1000 for permille in TAIL_PERMILLES}
    return describe(reports_df, ["modal_price"], probabilities).drop("price_column")


def select_commodity_prices(reports_df: DataFrame) -> DataFrame:
    """Select the commodity and modal price, dropping rows where either is null."""
    prices_df = reports_df.select("commodity", "modal_price")
    return prices_df.filter(
        F.col("commodity").isNotNull() & F.col("modal_price").isNotNull()
    )


def build_commodity_distribution(reports_df: DataFrame) -> Distribution:
    """Build the distribution of modal prices per commodity."""
    return Distribution(
        select_commodity_prices(reports_df), ["commodity"], "modal_price"
    )


def compute_commodity_stats(reports_df: DataFrame) -> DataFrame:
    """Compute modal price statistics and upper quantiles per commodity, ranked by maximum price."""
    probabilities = {
        "minimum": 0,
        "median": 0.5,
        "p95": 0.95,
        "p99": 0.99,
        "p999": 0.999,
        "maximum": 1,
    }
    stats_df = build_commodity_distribution(reports_df).quantiles(probabilities)
    ranked_df = with_row_number(
        stats_df, [], [F.desc("maximum"), "commodity"], "max_rank"
    )
    return ranked_df.select(
        *(
            "commodity",
            "records",
            "minimum",
            "median",
            "mean",
            "p95",
            "p99",
            "p999",
            "maximum",
        ),
        F.col("max_rank").cast("int"),
    )
