"""DuckDB SQL reference queries for the history jobs."""

from cropledger.functions.sql import SPLIT, YEAR_AND_MONTH, metric_aggregates
from cropledger.profiling.sql import FILTER_PRICE_OUTLIERS

_FEATURE_NAMES = """prev_month_market_commodity_avg, prev_year_same_month_avg,
    prev_3_available_months_avg, prev_month_state_commodity_avg, prev_month_commodity_avg,
    prev_month_market_avg"""


def _monthly_ctes(table: str) -> str:
    return f"""
    WITH used AS (
        SELECT *, {YEAR_AND_MONTH}, (year(arrival_date) * 12 + month(arrival_date))::INT AS month_no
        FROM {table} WHERE state IS NOT NULL AND market IS NOT NULL AND arrival_date IS NOT NULL
            AND modal_price IS NOT NULL
    ), series AS (
        SELECT market, commodity_code, "year", "month", month_no, count(*) AS records,
            avg(modal_price) AS monthly_avg
        FROM used WHERE commodity_code IS NOT NULL GROUP BY ALL
    )"""


def _lagged_avg(lag_months: int, *keys: str) -> str:
    key_condition = " AND ".join(f"u.{key} = r.{key}" for key in keys)
    month_condition = f"u.month_no = r.month_no - {lag_months}"
    return f"(SELECT avg(modal_price) FROM used u WHERE {key_condition} AND {month_condition})"


_SERIES_JOIN_CONDITION = "s.market = r.market AND s.commodity_code = r.commodity_code"
_EARLIER_MONTHS = (
    f"FROM series s WHERE {_SERIES_JOIN_CONDITION} AND s.month_no < r.month_no"
)

_LONG_LAG_FEATURES = f"""{_lagged_avg(12, "market", "commodity_code")} AS prev_year_same_month_avg,
    (SELECT list_avg(list(s.monthly_avg ORDER BY s.month_no DESC)[:3]) {_EARLIER_MONTHS})
    AS prev_3_available_months_avg"""

_FEATURES = f"""{_lagged_avg(1, "market", "commodity_code")} AS prev_month_market_commodity_avg,
    {_LONG_LAG_FEATURES}, {_lagged_avg(1, "state", "commodity_code")} AS prev_month_state_commodity_avg,
    {_lagged_avg(1, "commodity_code")} AS prev_month_commodity_avg,
    {_lagged_avg(1, "market")} AS prev_month_market_avg"""

_MONTHLY_CTES = _monthly_ctes("price_records")
_MONTHLY_AGGREGATES = (
    '"year", "month", count(*) AS records, avg(modal_price) AS monthly_avg FROM used'
)
_GROUP_WITH_CODE = "WHERE commodity_code IS NOT NULL GROUP BY ALL"

MONTHLY_PRICE_AVERAGES = f"""{_MONTHLY_CTES}
SELECT 'market_commodity' AS grain, NULL AS state, market, commodity_code, {_MONTHLY_AGGREGATES} {_GROUP_WITH_CODE}
UNION ALL SELECT 'state_commodity', state, NULL, commodity_code, {_MONTHLY_AGGREGATES} {_GROUP_WITH_CODE}
UNION ALL SELECT 'commodity', NULL, NULL, commodity_code, {_MONTHLY_AGGREGATES} {_GROUP_WITH_CODE}
UNION ALL SELECT 'market', NULL, market, NULL, {_MONTHLY_AGGREGATES} GROUP BY ALL"""

MARKET_COMMODITY_HISTORY = f"""{_MONTHLY_CTES}
SELECT market, commodity_code, "year", "month", monthly_avg,
    month_no - (SELECT max(s.month_no) {_EARLIER_MONTHS}) AS months_since_previous,
    {_lagged_avg(1, "market", "commodity_code")} AS prev_month_avg, {_LONG_LAG_FEATURES}
FROM series r"""

BUILD_HISTORICAL_FEATURES = f"""{_MONTHLY_CTES}, spine AS (
    SELECT state, market, commodity_code, "year", "month", month_no FROM used {_GROUP_WITH_CODE}
    UNION ALL
    SELECT NULL, market, NULL, "year", "month", month_no FROM used
    GROUP BY market, "year", "month", month_no HAVING count(commodity_code) = 0
)
SELECT state, market, commodity_code, "year", "month", {_FEATURES} FROM spine r"""

PRICES_WITH_HISTORY = (
    f"{_MONTHLY_CTES} SELECT record_id, modal_price, {_FEATURES} FROM used r"
)

REFRESH_MONTHLY_HISTORY = f"""{_MONTHLY_CTES}
SELECT market, commodity_code, "year", "month", records, monthly_avg,
    {_lagged_avg(1, "market", "commodity_code")} AS prev_month_avg,
    CASE WHEN NOT EXISTS (SELECT 1 FROM used s WHERE {_SERIES_JOIN_CONDITION} AND s.month_no = r.month_no
            AND loaded_at < TIMESTAMP '2026-07-01') THEN 'inserted'
        WHEN EXISTS (SELECT 1 FROM used s WHERE {_SERIES_JOIN_CONDITION} AND r.month_no - s.month_no IN (0, 1)
            AND loaded_at >= TIMESTAMP '2026-07-01') THEN 'updated'
        ELSE 'kept' END AS "action"
FROM series r"""

BASELINE_BACKTEST = f"""
{_monthly_ctes(f"(SELECT * FROM ({FILTER_PRICE_OUTLIERS}) WHERE modal_price > 0)")}, later AS (
    SELECT {SPLIT} AS split, modal_price, {_FEATURES} FROM used r WHERE "year" >= 2025
), guesses AS (
    SELECT split, predictor, abs(modal_price - predicted) AS miss,
        CASE WHEN predicted IS NOT NULL THEN modal_price END AS actual
    FROM later UNPIVOT INCLUDE NULLS (predicted FOR predictor IN ({_FEATURE_NAMES}))
)
SELECT split, predictor, count(*) AS records, count(miss) AS covered, {metric_aggregates("actual", "miss")}
FROM guesses GROUP BY split, predictor"""
