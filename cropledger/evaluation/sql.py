"""DuckDB SQL equivalents of the evaluation jobs."""

from cropledger.functions.sql import metric_aggregates

PREDICTION_ERRORS = """
SELECT *, abs(actual_price - predicted_price) AS absolute_error,
    abs(actual_price - predicted_price) / actual_price * 100 AS percentage_error
FROM forecast_log WHERE actual_price > 0 AND predicted_price IS NOT NULL"""

_SCORED = f"WITH scored AS ({PREDICTION_ERRORS})"


def _metric_aggregates(prefix: str = "") -> str:
    return metric_aggregates("actual_price", "absolute_error", prefix)


_HIT_RATES = ", ".join(
    f"100 * count(*) FILTER (absolute_error <= {threshold}) / count(*) AS within_{threshold}"
    for threshold in (500, 1000, 2000, 5000)
)

ROBUST_EVALUATION = f"""{_SCORED},
overall AS (SELECT model_name, {_metric_aggregates("overall_")} FROM scored GROUP BY model_name),
normal AS (
    SELECT model_name, {_metric_aggregates("normal_")}, median(absolute_error) AS normal_median_error,
        {_HIT_RATES}
    FROM scored WHERE actual_price <= 100000 GROUP BY model_name
), wide AS (SELECT * FROM overall LEFT JOIN normal USING (model_name))
SELECT * FROM wide
UNPIVOT INCLUDE NULLS ("value" FOR metric IN (COLUMNS(* EXCLUDE (model_name))))"""

MODEL_COMPARISON = f"""{_SCORED},
validated AS (
    SELECT model_name, count(*) AS records, {_metric_aggregates()},
        (row_number() OVER (ORDER BY avg(absolute_error), model_name))::INT AS mae_rank
    FROM scored WHERE year(arrival_date) = 2025 GROUP BY model_name
), tested AS (
    SELECT model_name, 1 AS mae_rank, {_metric_aggregates("test_")}
    FROM scored WHERE year(arrival_date) >= 2026 GROUP BY model_name
)
SELECT * FROM validated LEFT JOIN tested USING (model_name, mae_rank)"""

ERROR_SUMMARY = f"""{_SCORED}
SELECT model_name, count(*) AS records, avg(absolute_error) AS mean_error,
    median(absolute_error) AS median_error, max(absolute_error) AS max_error,
    avg(percentage_error) AS mean_percentage_error
FROM scored GROUP BY model_name"""

PRICE_BAND_METRICS = f"""{_SCORED}
SELECT model_name,
    [band FOR band IN [1000, 5000, 10000, 25000, 100000] IF actual_price <= band][1] AS band_upper,
    count(*) AS records, {_metric_aggregates()}
FROM scored WHERE actual_price <= 100000 GROUP BY 1, 2"""

COMMODITY_PERFORMANCE = f"""{_SCORED}, errors AS (
    SELECT model_name, commodity, count(*) AS records, avg(actual_price) AS actual_avg,
        avg(predicted_price) AS predicted_avg, avg(absolute_error) AS mae
    FROM scored WHERE commodity IS NOT NULL GROUP BY ALL
)
SELECT *,
    (row_number() OVER (PARTITION BY model_name ORDER BY round(mae, 6), commodity))::INT
    AS best_rank,
    (row_number() OVER (PARTITION BY model_name ORDER BY round(mae, 6) DESC, commodity))::INT
    AS worst_rank
FROM errors"""

ERROR_HISTOGRAM = f"""{_SCORED}, scoped AS (
    SELECT model_name, 'all' AS "scope", absolute_error AS miss FROM scored
    UNION ALL SELECT model_name, 'normal', absolute_error FROM scored WHERE actual_price <= 100000
), ranges AS (
    SELECT model_name, "scope", min(miss) - if(min(miss) = max(miss), 0.5, 0) AS lo,
        max(miss) + if(min(miss) = max(miss), 0.5, 0) AS hi
    FROM scoped GROUP BY 1, 2
), filled AS (
    SELECT model_name, "scope", least(49, floor(50 * (miss - lo) / (hi - lo)))::INT AS bin_no,
        count(*) AS records
    FROM scoped JOIN ranges USING (model_name, "scope") GROUP BY ALL
)
SELECT model_name, "scope", bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high, coalesce(records, 0) AS records
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
LEFT JOIN filled USING (model_name, "scope", bin_no)"""
