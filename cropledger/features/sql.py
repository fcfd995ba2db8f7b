"""DuckDB SQL reference queries for the feature jobs."""

from cropledger.functions.sql import (
    CALENDAR,
    CYCLIC,
    NAME_COLUMNS,
    REPORT_COLUMNS,
    SEASON,
    SPLIT,
    date,
    strip,
)

_NAME_COLUMNS = NAME_COLUMNS.split(", ")
_SINGLE_FEATURES = [*_NAME_COLUMNS, "season"]
_PAIR_FEATURES = [
    "commodity_market",
    "commodity_state",
    "commodity_season",
    "market_season",
    "commodity_month",
]

DATE_FEATURES = (
    f"{CALENDAR}, {SEASON} AS season, strftime(arrival_date, '%Y-%m') AS year_month"
)

_NULL_FILLED_NAMES = ", ".join(
    f"coalesce({name}, 'Unknown') AS {name}" for name in _NAME_COLUMNS
)
_BASE_CTES = f"""
WITH dated AS (
    SELECT *, {SEASON} AS season, month(arrival_date)::VARCHAR AS "month", {SPLIT} AS split
    FROM price_records WHERE arrival_date IS NOT NULL
), named AS (SELECT * REPLACE ({_NULL_FILLED_NAMES}) FROM dated),
training AS (SELECT * FROM dated WHERE split = 'train' AND modal_price > 0),
named_training AS (SELECT * FROM named WHERE split = 'train' AND modal_price > 0)"""

_FREQUENCY = "count(*) / (SELECT greatest(count(*), 1) FROM training)"
_SMOOTHED_MEAN = """(coalesce(sum(t.modal_price), 0)
    + 20 * (SELECT avg(modal_price) FROM named_training)) / (count(*) + 20)"""


def _target_encoding_map(feature: str) -> str:
    first, _, second = feature.partition("_")
    second_category = f't."{second}"' if second else "''"
    return f"""
    SELECT '{feature}' AS feature, {first} AS category, {second_category} AS second_category,
        count(*) AS records, {_SMOOTHED_MEAN} AS encoded
    FROM named_training t GROUP BY 2, 3"""


def _target_encode(feature: str) -> str:
    join_condition = " AND ".join(
        f't."{column}" = r."{column}"' for column in feature.split("_")
    )
    return f"(SELECT {_SMOOTHED_MEAN} FROM named_training t WHERE {join_condition}) AS {feature}_te"


def _frequency_encode(column: str) -> str:
    return f"(SELECT {_FREQUENCY} FROM training t WHERE t.{column} = r.{column}) AS {column}_freq"


def _frequency_encode_with_fallback(name: str) -> str:
    lookup_query = f"SELECT max(frequency) FROM maps WHERE feature = '{name}'"
    return f"""coalesce(({lookup_query} AND category = r.{name}),
        ({lookup_query} AND lower({strip("category")}) = lower(r.{name})), 0) AS {name}_freq"""


BUILD_DATE_FEATURES = f"""
SELECT record_id, {REPORT_COLUMNS}, {DATE_FEATURES} FROM price_records WHERE arrival_date IS NOT NULL"""

TIME_SPLIT_REPORT = f"""
WITH labelled AS (
    SELECT record_id,
        CASE WHEN arrival_date IS NULL OR modal_price IS NULL THEN 'invalid'
        ELSE {SPLIT} END AS split
    FROM price_records
)
SELECT split, count(record_id) AS records,
    CASE WHEN split <> 'invalid' THEN 100 * count(record_id)
        / (SELECT nullif(count(*), 0) FROM labelled WHERE split <> 'invalid') END AS share_percent
FROM (VALUES ('invalid'), ('train'), ('validation'), ('test')) splits (split)
LEFT JOIN labelled USING (split) GROUP BY split"""

CATEGORY_DICTIONARY = _BASE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, {feature} AS category,
        (row_number() OVER (ORDER BY min(record_id)) - 1)::INT AS category_id
    FROM named WHERE split = 'train' GROUP BY {feature}"""
    for feature in _SINGLE_FEATURES
)

_ID_COLUMNS = ", ".join(
    f"""coalesce((SELECT category_id FROM ids WHERE feature = '{name}' AND category = r.{name}), -1)
    AS {name}_id"""
    for name in _SINGLE_FEATURES
)

ENCODE_CATEGORY_IDS = f"""{_BASE_CTES}, ids AS ({CATEGORY_DICTIONARY})
SELECT record_id, split, {_ID_COLUMNS}, commodity_code, {CALENDAR}, modal_price
FROM named r WHERE modal_price IS NOT NULL"""

COMMODITY_CODE_MAP = """
SELECT commodity,
    arg_min(commodity_code, record_id) FILTER (commodity_code IS NOT NULL) AS commodity_code,
    count(DISTINCT commodity_code)::INT AS code_count,
    count(DISTINCT commodity_code) > 1 AS has_conflict, min(record_id) AS first_record_id
FROM price_records WHERE commodity IS NOT NULL GROUP BY commodity"""

FREQUENCY_ENCODING_MAPS = _BASE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, {feature} AS category, count(*) AS records, {_FREQUENCY} AS frequency
    FROM training WHERE {feature} IS NOT NULL GROUP BY {feature}"""
    for feature in _SINGLE_FEATURES
)

AMEND_CODE_FREQUENCY = f"""{_BASE_CTES}
SELECT commodity_code, {_FREQUENCY} AS frequency
FROM training WHERE commodity_code IS NOT NULL GROUP BY commodity_code"""

TARGET_ENCODING_MAPS = _BASE_CTES + " UNION ALL ".join(
    map(_target_encoding_map, _SINGLE_FEATURES + _PAIR_FEATURES)
)

TARGET_ENCODED_FEATURES = f"""{_BASE_CTES}
SELECT record_id, split, {", ".join(map(_target_encode, _SINGLE_FEATURES))}, commodity_code, {CALENDAR},
    modal_price
FROM named r WHERE modal_price > 0"""

INTERACTION_FEATURES = f"""{_BASE_CTES}
SELECT record_id, split, {", ".join(map(_target_encode, _SINGLE_FEATURES + _PAIR_FEATURES))}, commodity_code,
    {CALENDAR}, {CYCLIC}, modal_price
FROM named r WHERE modal_price > 0"""

FREQUENCY_FEATURES = f"""{_BASE_CTES}
SELECT record_id, split, {", ".join(map(_frequency_encode, _SINGLE_FEATURES))}, {CALENDAR}, {CYCLIC},
    {_frequency_encode("commodity_code")}, modal_price
FROM dated r WHERE modal_price > 0 AND year(arrival_date) <= 2026"""

_TRIMMED_NAMES = ", ".join(
    f"nullif({strip(name)}, '') AS {name}" for name in _NAME_COLUMNS
)

PREDICTION_REQUEST_FEATURES = f"""{_BASE_CTES},
maps AS ({FREQUENCY_ENCODING_MAPS}), codes AS ({COMMODITY_CODE_MAP}),
typed AS (
    SELECT DISTINCT request_id, {_TRIMMED_NAMES}, {date(strip("price_date"))} AS arrival_date
    FROM prediction_requests
), checked AS (
    SELECT r.*, {SEASON} AS season, commodity_code,
        CASE WHEN arrival_date IS NULL THEN 'bad_date'
            WHEN commodity_code IS NULL THEN 'unknown_commodity' ELSE 'ok' END AS status
    FROM typed r LEFT JOIN codes c ON lower({strip("c.commodity")}) = lower(r.commodity)
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY c.commodity = r.commodity DESC, first_record_id) = 1
), encoded AS (
    SELECT request_id, {", ".join(map(_frequency_encode_with_fallback, _NAME_COLUMNS))}, {_frequency_encode("season")},
        {CALENDAR}, {CYCLIC}, {_frequency_encode("commodity_code")}
    FROM checked r WHERE status = 'ok'
)
SELECT * FROM (SELECT request_id, status FROM checked) LEFT JOIN encoded USING (request_id)"""


def _unseen_category_query(feature: str) -> str:
    category_expr = f"[{feature.replace('_', ', ')}]"
    return f"""
    SELECT split, '{feature}' AS feature, count(*) AS records,
        count(*) FILTER (unseen) AS unseen_records,
        count(DISTINCT category) FILTER (unseen) AS unseen_categories,
        100 * count(*) FILTER (unseen) / count(*) AS unseen_percent
    FROM (
        SELECT split, {category_expr} AS category,
            NOT bool_or(split = 'train') OVER (PARTITION BY {category_expr}) AS unseen
        FROM named WHERE modal_price > 0)
    WHERE split <> 'train' GROUP BY split"""


UNSEEN_CATEGORY_REPORT = _BASE_CTES + " UNION ALL ".join(
    map(_unseen_category_query, [*_NAME_COLUMNS, "commodity_market"])
)
