"""DuckDB SQL equivalents of the data preparation pipelines."""

from cropledger.cleaning.sql import CLEAN_PRICES
from cropledger.features.sql import CATEGORY_DICTIONARY, DATE_FEATURES
from cropledger.history.sql import BUILD_HISTORICAL_FEATURES
from cropledger.profiling.sql import FILTER_PRICE_OUTLIERS, drop_outliers_sql

RAW_TO_FEATURED_PRICES = f"""
WITH cleaned AS ({CLEAN_PRICES})
SELECT *, {DATE_FEATURES} FROM ({drop_outliers_sql("cleaned")})"""

ARCHIVE_TO_MODEL_INPUTS = f"""
WITH usual AS ({FILTER_PRICE_OUTLIERS}),
    ids AS ({CATEGORY_DICTIONARY.replace("price_records", "usual")}),
    panel AS ({BUILD_HISTORICAL_FEATURES.replace("price_records", "usual")})
SELECT state, market, commodity_code, "year", "month",
    CASE WHEN state IS NOT NULL THEN coalesce(s.category_id, -1) END AS state_id,
    coalesce(m.category_id, -1) AS market_id, COLUMNS('^prev_')
FROM panel
LEFT JOIN ids s ON s.feature = 'state' AND s.category = state
LEFT JOIN ids m ON m.feature = 'market' AND m.category = market"""
