"""DuckDB SQL equivalents of the profiling jobs."""

from cropledger.functions.sql import NAME_COLUMNS, PRICE_COLUMNS, REPORT_COLUMNS

_DISPLAY_COLUMNS = (
    f"state, district, market, commodity, variety, arrival_date, {PRICE_COLUMNS}"
)


def fences_sql(table: str) -> str:
    """Build a query for each commodity's quartiles and IQR fences."""
    return f"""
    SELECT *, greatest(0, q1 - 1.5 * (q3 - q1)) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (
        SELECT commodity, count(*) AS records,
            quantile_cont(modal_price, 0.25) AS q1, quantile_cont(modal_price, 0.75) AS q3
        FROM {table} WHERE commodity IS NOT NULL AND modal_price IS NOT NULL GROUP BY commodity)"""


def drop_outliers_sql(table: str) -> str:
    """Build a query for the valid reports whose modal price is within their commodity's fences."""
    return f"""
    SELECT r.* FROM {table} r JOIN ({fences_sql(table)}) f ON r.commodity = f.commodity
    WHERE arrival_date IS NOT NULL AND modal_price BETWEEN min_price AND max_price
        AND modal_price BETWEEN lower_fence AND upper_fence"""


def _summary_stats_sql(column: str, quantiles: dict[str, float]) -> str:
    quantile_exprs = ", ".join(
        f"quantile_cont({column}, {p}) AS {name}" for name, p in quantiles.items()
    )
    return f"""count({column}) AS records, avg({column}) AS mean, stddev_samp({column}) AS std_dev,
        min({column}) AS minimum, {quantile_exprs}, max({column}) AS maximum"""


COVERAGE_REPORT = """
SELECT count(*) AS records, count(DISTINCT state) AS states, count(DISTINCT district) AS districts,
    count(DISTINCT market) AS markets, count(DISTINCT commodity) AS commodities,
    count(DISTINCT variety) AS varieties, count(DISTINCT grade) AS grades,
    count(DISTINCT arrival_date) AS trading_days,
    min(arrival_date) AS first_date, max(arrival_date) AS last_date,
    min(modal_price) AS min_modal_price, max(modal_price) AS max_modal_price
FROM price_records"""

RECORDS_BY_YEAR = """
SELECT year(arrival_date)::INT AS "year", count(*) AS records
FROM price_records WHERE arrival_date IS NOT NULL GROUP BY ALL"""

DISTINCT_NAMES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS "name", count(*) AS records,
        min(arrival_date) AS first_date, max(arrival_date) AS last_date
    FROM price_records WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in NAME_COLUMNS.split(", ")
)

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

PRICE_SUMMARY_STATS = " UNION ALL ".join(
    f"SELECT '{price}' AS price_column, {_summary_stats_sql(price, _QUARTILES)} FROM price_records"
    for price in PRICE_COLUMNS.split(", ")
)

_TAIL_QUANTILES = {
    f"q{n:03d}": n / 1000 for n in (1, 10, 50, 250, 500, 750, 950, 990, 999)
}

PRICE_OUTLIER_REPORT = f"""
SELECT {_summary_stats_sql("modal_price", _TAIL_QUANTILES)},
    count(*) FILTER (modal_price < 10) AS low_records,
    count(*) FILTER (modal_price > 100000) AS high_records
FROM price_records"""

COMMODITY_PRICE_STATS = """
SELECT commodity, count(*) AS records, min(modal_price) AS minimum,
    quantile_cont(modal_price, 0.5) AS median, avg(modal_price) AS mean,
    quantile_cont(modal_price, 0.95) AS p95, quantile_cont(modal_price, 0.99) AS p99,
    quantile_cont(modal_price, 0.999) AS p999, max(modal_price) AS maximum,
    (row_number() OVER (ORDER BY max(modal_price) DESC, commodity))::INT AS max_rank
FROM price_records WHERE commodity IS NOT NULL AND modal_price IS NOT NULL GROUP BY commodity"""

EXTREME_PRICE_RECORDS = f"""
SELECT record_id, (row_number() OVER (ORDER BY modal_price DESC, record_id))::INT AS price_rank,
    {_DISPLAY_COLUMNS}
FROM price_records WHERE modal_price > 100000 QUALIFY price_rank <= 50"""

SUSPICIOUS_PRICE_RECORDS = f"""
SELECT record_id, 'low' AS kind, row_number() OVER (ORDER BY record_id) AS list_rank, {_DISPLAY_COLUMNS}
FROM price_records WHERE modal_price < 10
UNION ALL
SELECT record_id, 'high', row_number() OVER (ORDER BY modal_price DESC, record_id), {_DISPLAY_COLUMNS}
FROM price_records WHERE modal_price > 100000"""

COMMODITY_IQR_FENCES = f"""
SELECT commodity, records, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (modal_price < lower_fence) AS below_records,
    count(*) FILTER (modal_price > upper_fence) AS above_records
FROM price_records JOIN ({fences_sql("price_records")}) USING (commodity) GROUP BY ALL"""

FILTER_PRICE_OUTLIERS = (
    f"SELECT record_id, {REPORT_COLUMNS} FROM ({drop_outliers_sql('price_records')})"
)
