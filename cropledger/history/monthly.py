"""Monthly average prices and the lagged features derived from them.

Reports are pre-aggregated to monthly sums. Every window then covers only one market's commodity
codes and months, so its partition size does not depend on how many reports the market has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropledger.functions.accuracy import regression_metrics
from cropledger.functions.dates import month_index, year_and_month
from cropledger.operators.columns import alias_columns
from cropledger.operators.lookup import LookupTable
from cropledger.schemas import RECORD_ID
from cropledger.sources.scratch import materialize

# A market is identified by name only, regardless of the state it is reported in.
SERIES_KEYS = ("market", "commodity_code")
PANEL_KEYS = ("state", *SERIES_KEYS)
GRAINS = {
    "market_commodity": SERIES_KEYS,
    "state_commodity": ("state", "commodity_code"),
    "commodity": ("commodity_code",),
    "market": ("market",),
}
HISTORY_FEATURES = (
    "prev_month_market_commodity_avg",
    "prev_year_same_month_avg",
    "prev_3_available_months_avg",
    "prev_month_state_commodity_avg",
    "prev_month_commodity_avg",
    "prev_month_market_avg",
)


def with_month_index(reports_df: DataFrame) -> DataFrame:
    """Drop reports with a null state, market, date or modal price, and add ``month_index``."""
    for column in ("state", "market", "arrival_date", "modal_price"):
        reports_df = reports_df.filter(F.col(column).isNotNull())
    return reports_df.withColumn("month_index", month_index("arrival_date"))


def aggregate_series_by_month(reports_df: DataFrame) -> DataFrame:
    """Compute ``records`` and price ``total`` per market, code and month. Supports streaming."""
    with_code_df = with_month_index(reports_df).filter(_has_commodity_code())
    return with_code_df.groupBy(*SERIES_KEYS, "month_index").agg(
        *_count_and_sum_aggregates()
    )


def roll_up(sums_df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Aggregate monthly sums to a coarser grain."""
    return sums_df.groupBy(*keys, "month_index").agg(
        F.sum("records").alias("records"), F.sum("total").alias("total"), *extra_aggs
    )


def monthly_avg() -> Column:
    """Return the average price for a row of monthly sums."""
    return F.col("total") / F.col("records")


def lagged_monthly_avg(months: int) -> Column:
    """Return the series' average price exactly ``months`` calendar months earlier, or null."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("month_index")
    return F.max(monthly_avg()).over(window.rangeBetween(-months, -months))


def calendar_month() -> list[Column]:
    """Return the ``year`` and ``month`` columns derived from ``month_index``."""
    return year_and_month(F.col("month_index"))


def averages_by_grain(reports_df: DataFrame) -> DataFrame:
    """Compute monthly average prices at all four grains in one scan. Keys outside a grain are null."""
    grain = F.coalesce(
        *(
            F.when(F.grouping_id() == _grouping_id(keys), name)
            for name, keys in GRAINS.items()
        )
    )
    return (
        with_month_index(reports_df)
        .groupingSets(
            [["month_index", *keys] for keys in GRAINS.values()],
            "month_index",
            *PANEL_KEYS,
        )
        .agg(grain.alias("grain"), *_count_and_sum_aggregates())
        .filter(_has_commodity_code() | (F.col("grain") == "market"))
        .select(
            "grain",
            *PANEL_KEYS,
            *calendar_month(),
            "records",
            monthly_avg().alias("monthly_avg"),
        )
    )


def build_series_history(reports_df: DataFrame) -> DataFrame:
    """Compute the average, months since the previous row and lagged averages per series and month."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("month_index")
    features = {
        "monthly_avg": monthly_avg(),
        "months_since_previous": F.col("month_index")
        - F.lag("month_index").over(window),
        "prev_month_avg": lagged_monthly_avg(1),
        **_long_lag_features(),
    }
    return aggregate_series_by_month(reports_df).select(
        *SERIES_KEYS, *calendar_month(), *alias_columns(features)
    )


def build_feature_panel(reports_df: DataFrame) -> DataFrame:
    """Compute the HISTORY_FEATURES per state, market, commodity code and month.

    If none of a market's reports in a month has a code, it gets one row with null state and code.
    """
    features_df = _series_features(reports_df).filter(
        _has_commodity_code() | ~F.col("market_has_codes")
    )
    state = F.when(_has_commodity_code(), F.col("state")).alias("state")
    panel_df = features_df.filter(_has_commodity_code() | (F.col("state_no") == 0))
    return panel_df.select(state, *SERIES_KEYS, *calendar_month(), *HISTORY_FEATURES)


def with_history(reports_df: DataFrame) -> DataFrame:
    """Add the HISTORY_FEATURES (null if no history) to the reports that ``with_month_index`` keeps."""
    join_keys = [*SERIES_KEYS, "month_index", "state"]
    lookup = LookupTable.derived(
        _series_features(reports_df).select(*join_keys, *HISTORY_FEATURES)
    )
    joined_df = lookup.join(
        with_month_index(reports_df),
        join_keys,
        "left",
        identity=RECORD_ID,
        null_safe=True,
    )
    return joined_df.select(*reports_df.columns, *HISTORY_FEATURES)


def backtest(df: DataFrame) -> DataFrame:
    """Evaluate each feature added by ``with_history`` as a standalone price predictor, per ``split``."""
    actual = F.col("modal_price")
    predicted = F.col("predicted")
    metrics = regression_metrics(
        actual, F.abs(actual - predicted), where=predicted.isNotNull()
    )
    return (
        df.unpivot(
            ["split", "modal_price"], list(HISTORY_FEATURES), "predictor", "predicted"
        )
        .groupBy("split", "predictor")
        .agg(
            F.count("*").alias("records"), F.count(predicted).alias("covered"), *metrics
        )
    )


def _series_features(reports_df: DataFrame) -> DataFrame:
    """Compute the HISTORY_FEATURES for every state, market, code and month that has reports."""
    sums_df = materialize(
        with_month_index(reports_df)
        .groupBy(*PANEL_KEYS, "month_index")
        .agg(*_count_and_sum_aggregates())
    )

    # Repartition by market so that the roll-up and all windows share a single shuffle.
    series_df = roll_up(
        sums_df.repartition("market"),
        SERIES_KEYS,
        F.collect_list("state").alias("states"),
    )
    market_window = Window.partitionBy("market").orderBy("month_index")
    prev_month = market_window.rangeBetween(-1, -1)
    current_month = market_window.rangeBetween(0, 0)
    lags = {
        "prev_month_market_commodity_avg": lagged_monthly_avg(1),
        **_long_lag_features(),
    }
    features = {
        name: F.when(_has_commodity_code(), lag) for name, lag in lags.items()
    } | {
        "prev_month_market_avg": F.sum("total").over(prev_month)
        / F.sum("records").over(prev_month),
        "market_has_codes": F.count("commodity_code").over(current_month) > 0,
    }
    features_df = series_df.withColumns(features).select(
        "*", F.posexplode("states").alias("state_no", "state")
    )

    for grain in ("state_commodity", "commodity"):
        keys = GRAINS[grain]
        lagged_avg_df = roll_up(sums_df, keys).select(
            *keys,
            (F.col("month_index") + 1).alias("month_index"),
            monthly_avg().alias(f"prev_month_{grain}_avg"),
        )
        lookup = LookupTable.derived(lagged_avg_df)
        features_df = lookup.join(
            features_df,
            [*keys, "month_index"],
            "left",
            identity=PANEL_KEYS,
            key_source=sums_df,
        )
    return features_df


def _long_lag_features() -> dict[str, Column]:
    trailing_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy("month_index").rowsBetween(-3, -1)
    )
    return {
        "prev_year_same_month_avg": lagged_monthly_avg(12),
        "prev_3_available_months_avg": F.avg(monthly_avg()).over(trailing_window),
    }


def _count_and_sum_aggregates() -> list[Column]:
    return [F.count("*").alias("records"), F.sum("modal_price").alias("total")]


def _has_commodity_code() -> Column:
    return F.col("commodity_code").isNotNull()


def _grouping_id(keys: Sequence[str]) -> int:
    """Return Spark's grouping ID: one bit per omitted column, with the last column as the lowest bit."""
    return sum(
        1 << bit
        for bit, column in enumerate(reversed(PANEL_KEYS))
        if column not in keys
    )
