"""DuckDB reference queries for the final output of the streaming jobs."""

from cropledger.cleaning.sql import CLASSIFIED_ROWS, CLEAN_PRICES, VIOLATION_COUNTS
from cropledger.evaluation.sql import PREDICTION_ERRORS
from cropledger.functions.sql import PRICE_COLUMNS, REPORT_COLUMNS
from cropledger.history.sql import MONTHLY_PRICE_AVERAGES
from cropledger.marketplace.sql import CHANGED_FARMERS
from cropledger.profiling.sql import fences_sql

STREAM_CLEAN_PRICES = f"SELECT {REPORT_COLUMNS} FROM ({CLEAN_PRICES})"

STREAM_CLEANING_COUNTERS = f"""
SELECT source_file, {VIOLATION_COUNTS}, count(*) FILTER (fault IS NULL) AS valid_rows
FROM ({CLASSIFIED_ROWS}) GROUP BY source_file"""

STREAM_MONTHLY_AVERAGES = f"""
SELECT * EXCLUDE (grain, state) FROM ({MONTHLY_PRICE_AVERAGES}) WHERE grain = 'market_commodity'"""

STREAM_OUTLIER_ALERTS = f"""
WITH earlier AS (SELECT * FROM price_records WHERE year(arrival_date) <= 2024)
SELECT record_id, commodity, modal_price, lower_fence, upper_fence,
    CASE WHEN lower_fence IS NULL THEN 'unknown_commodity' WHEN modal_price < lower_fence THEN 'low'
        WHEN modal_price > upper_fence THEN 'high' END AS reason
FROM price_records LEFT JOIN ({fences_sql("earlier")}) USING (commodity)
WHERE year(arrival_date) >= 2025 AND modal_price IS NOT NULL AND reason IS NOT NULL"""

STREAM_LATEST_PRICES = f"""
SELECT market_id, commodity, market_name, price_id, price_date, {PRICE_COLUMNS}
FROM market_prices JOIN markets USING (market_id)
WHERE commodity IS NOT NULL AND price_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market_id, commodity ORDER BY price_date DESC, price_id DESC) = 1"""

STREAM_FARMER_UPDATES = f"SELECT * EXCLUDE (last_request_id) FROM ({CHANGED_FARMERS})"

_HITS = ", ".join(
    f"count(*) FILTER (absolute_error <= {threshold}) AS within_{threshold}"
    for threshold in (500, 1000, 2000, 5000)
)

STREAM_MODEL_ERRORS = f"""
SELECT model_name, strftime(arrival_date, '%Y-%m') AS year_month, count(*) AS records,
    avg(absolute_error) AS mae, sqrt(avg(absolute_error * absolute_error)) AS rmse, {_HITS}
FROM ({PREDICTION_ERRORS}) WHERE arrival_date IS NOT NULL GROUP BY 1, 2"""
