"""Price outlier detection: fixed thresholds for review and per-commodity IQR fences for filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.functions.prices import (
    MAX_NORMAL_PRICE,
    MIN_NORMAL_PRICE,
    prices_in_order,
)
from cropledger.operators.lookup import LookupTable
from cropledger.operators.ordering import with_row_number, top_n_rows
from cropledger.operators.quantiles import Distribution
from cropledger.profiling.summaries import build_commodity_distribution
from cropledger.schemas import PRICE_COLUMNS, RECORD_ID

# Distance from the quartiles to the fences, in interquartile ranges (Tukey's rule).
IQR_MULTIPLIER = 1.5

FENCE_COLUMNS = ("commodity", "records", "q1", "q3", "lower_fence", "upper_fence")
_DISPLAY_COLUMNS = (
    "state",
    "district",
    "market",
    "commodity",
    "variety",
    "arrival_date",
    *PRICE_COLUMNS,
)


def get_highest_prices(records_df: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` records above ``MAX_NORMAL_PRICE``, ranked by modal price."""
    high_df = records_df.filter(F.col("modal_price") > MAX_NORMAL_PRICE).select(
        "record_id", *_DISPLAY_COLUMNS
    )
    ranked_df = top_n_rows(
        high_df, [F.desc("modal_price"), "record_id"], limit, "price_rank"
    )
    return ranked_df.select("record_id", "price_rank", *_DISPLAY_COLUMNS)


def get_first_low_prices(records_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` records below ``MIN_NORMAL_PRICE``, ordered by ``record_id``."""
    low_df = records_df.filter(F.col("modal_price") < MIN_NORMAL_PRICE)
    return (
        low_df.select("record_id", *_DISPLAY_COLUMNS).orderBy("record_id").limit(limit)
    )


def find_suspicious_prices(records_df: DataFrame) -> DataFrame:
    """Return out-of-range records, ranking low ones by ``record_id`` and high ones by descending price."""
    price = F.col("modal_price")
    is_high = price > MAX_NORMAL_PRICE
    flagged_df = records_df.filter((price < MIN_NORMAL_PRICE) | is_high).select(
        "record_id",
        F.when(is_high, "high").otherwise("low").alias("kind"),
        *_DISPLAY_COLUMNS,
    )
    ranked_df = with_row_number(
        flagged_df, ["kind"], [F.when(is_high, price).desc(), "record_id"], "list_rank"
    )
    return ranked_df.select("record_id", "kind", "list_rank", *_DISPLAY_COLUMNS)


def with_fences(quartiles_df: DataFrame) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` columns computed from ``q1`` and ``q3``."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    return quartiles_df.withColumns(
        {"lower_fence": F.greatest(F.lit(0.0), q1 - margin), "upper_fence": q3 + margin}
    )


def is_within_fences() -> Column:
    """Return a predicate that checks the modal price is within the fences, inclusive."""
    return F.col("modal_price").between(F.col("lower_fence"), F.col("upper_fence"))


def compute_fences(reports_df: DataFrame) -> DataFrame:
    """Compute ``lower_fence`` and ``upper_fence`` per commodity from exact quartiles."""
    distribution = build_commodity_distribution(reports_df)
    return _fences_from_distribution(distribution).select(
        "commodity", "lower_fence", "upper_fence"
    )


def build_fence_report(reports_df: DataFrame) -> DataFrame:
    """Return the quartiles, fences and outlier counts for each commodity."""
    distribution = build_commodity_distribution(reports_df)

    def count_records_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("weight")).otherwise(0))

    return (
        LookupTable.derived(_fences_from_distribution(distribution))
        .join(distribution.counts, ["commodity"], identity=["value"])
        .groupBy(*FENCE_COLUMNS)
        .agg(
            count_records_where("value < lower_fence").alias("below_records"),
            count_records_where("value > upper_fence").alias("above_records"),
        )
    )


def drop_outliers(
    reports_df: DataFrame, id_columns: Sequence[str] = RECORD_ID
) -> DataFrame:
    """Keep reports with a date, min <= modal <= max, and a modal price within the commodity's fences."""
    valid_df = reports_df.filter(F.col("arrival_date").isNotNull() & prices_in_order())
    joined_df = LookupTable.derived(compute_fences(reports_df)).join(
        valid_df, ["commodity"], identity=id_columns
    )
    return joined_df.filter(is_within_fences()).select(*reports_df.columns)


def build_outlier_alerts(records_df: DataFrame, fences: LookupTable) -> DataFrame:
    """Flag priced records that are outside ``fences`` or have an unknown commodity, with the reason."""
    price = F.col("modal_price")
    reason = (
        F.when(F.col("lower_fence").isNull(), "unknown_commodity")
        .when(price < F.col("lower_fence"), "low")
        .when(price > F.col("upper_fence"), "high")
    )
    return (
        fences.join(
            records_df.filter(price.isNotNull()),
            ["commodity"],
            "left",
            identity=RECORD_ID,
        )
        .select("record_id", "commodity", price, "lower_fence", "upper_fence")
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )


def _fences_from_distribution(distribution: Distribution) -> DataFrame:
    return with_fences(distribution.quantiles({"q1": 0.25, "q3": 0.75})).select(
        *FENCE_COLUMNS
    )
