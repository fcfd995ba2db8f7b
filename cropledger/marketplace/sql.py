"""DuckDB SQL equivalents of the marketplace jobs."""

from cropledger.functions.sql import date, decimal, strip

_CONTACT_FIELDS = ["name", "phone", "location", "district", "state"]


def _calls(*endpoints: str) -> str:
    return f"(SELECT DISTINCT * FROM api_requests WHERE list_contains({list(endpoints)}, endpoint))"


def _json_field_sql(field: str) -> str:
    return f"json_extract_string(sent, '$.{field}')"


def _field_rule_sql(field_type: str, field: str) -> tuple[str, str]:
    """Return the validation predicate and value expression for a field of the given type."""
    text = strip(_json_field_sql(field))
    return {
        "text": ("true", _json_field_sql(field)),
        "phone": (
            f"regexp_full_match({text}, '[6-9][0-9]{{9}}')",
            _json_field_sql(field),
        ),
        "id": (
            f"regexp_full_match({text}, '0*[1-9][0-9]*')",
            f"TRY_CAST({text} AS BIGINT)",
        ),
        "quantity": (f"{decimal(text)} > 0", decimal(text)),
        "price": (f"{decimal(text)} >= 0", decimal(text)),
        "date": (f"{date(text)} IS NOT NULL", date(text)),
    }[field_type]


def _validation_sql(endpoint: str, field_types: dict[str, str]) -> str:
    rules = {
        field: _field_rule_sql(field_type, field)
        for field, field_type in field_types.items()
    }
    missing = ", ".join(
        f"if(coalesce({strip(_json_field_sql(f))}, '') = '', '{f}', NULL)"
        for f in rules
    )
    checks = " ".join(
        f"WHEN ({valid}) IS NOT TRUE THEN '{f}'" for f, (valid, _) in rules.items()
    )
    values = ", ".join(f'{value} AS "{field}"' for field, (_, value) in rules.items())
    return f"""
    SELECT request_id, received_at, path_id, {values},
        CASE WHEN (json_type(sent) = 'OBJECT' AND len(json_keys(sent)) > 0) IS NOT TRUE THEN 'body'
        ELSE coalesce(nullif(concat_ws(',', {missing}), ''), CASE {checks} END) END AS fault
    FROM (
        SELECT request_id, received_at, farmer_id AS path_id,
            CASE WHEN json_valid(body) THEN body END AS sent
        FROM {_calls(endpoint)})"""


def _insert_sql(
    endpoint: str,
    table: str,
    id_column: str,
    field_types: dict[str, str],
    parent: str = "",
) -> str:
    if parent:
        conflict = "NOT_FOUND"
        field = next(iter(field_types))
        constraint = f"EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = v.{field})"
    else:
        conflict, field = "DUPLICATE_RESOURCE", "phone"
        constraint = f"""NOT EXISTS (
                SELECT 1 FROM {table} t WHERE {strip("t.phone")} = {strip("v.phone")})
            AND row_number() OVER (
                PARTITION BY fault, {strip("v.phone")} ORDER BY received_at, request_id) = 1"""
    values = ", ".join(
        f'CASE WHEN created THEN "{name}" END AS "{name}"' for name in field_types
    )
    return f"""
    SELECT request_id,
        CASE WHEN created THEN 'CREATED' WHEN fault IS NULL THEN '{conflict}'
            ELSE 'VALIDATION_ERROR' END AS outcome,
        CASE WHEN NOT created THEN coalesce(fault, '{field}') END AS error_fields,
        CASE WHEN created THEN (SELECT coalesce(max({id_column}), 0) FROM {table})
            + row_number() OVER (PARTITION BY created ORDER BY received_at, request_id)
        END AS {id_column}, {values}
    FROM (
        SELECT *, fault IS NULL AND {constraint} AS created FROM ({_validation_sql(endpoint, field_types)}) v)"""


_FARMER_FIELD_TYPES = dict.fromkeys(_CONTACT_FIELDS, "text") | {"phone": "phone"}
_PRODUCE_FIELD_TYPES = {
    "farmer_id": "id",
    "crop": "text",
    "quantity": "quantity",
    "unit": "text",
    "expected_price": "price",
    "harvest_date": "date",
    "quality": "text",
}
_REQUIREMENT_FIELD_TYPES = {
    "buyer_id": "id",
    "commodity": "text",
    "required_quantity": "quantity",
    "unit": "text",
    "offered_price": "price",
    "quality_requirement": "text",
}

REGISTER_FARMERS = _insert_sql(
    "create_farmer", "farmers", "farmer_id", _FARMER_FIELD_TYPES
)
REGISTER_BUYERS = _insert_sql(
    "create_buyer", "buyers", "buyer_id", _FARMER_FIELD_TYPES | {"buyer_type": "text"}
)
SUBMIT_PRODUCE = _insert_sql(
    "create_produce", "produce", "produce_id", _PRODUCE_FIELD_TYPES, "farmers"
)
POST_BUYER_REQUIREMENTS = _insert_sql(
    "create_requirement",
    "buyer_requirements",
    "requirement_id",
    _REQUIREMENT_FIELD_TYPES,
    "buyers",
)

_LATEST_CONTACT_COLUMNS = ", ".join(
    f'coalesce(c."{name}", f."{name}") AS "{name}"' for name in _CONTACT_FIELDS
)

CHANGED_FARMERS = f"""
SELECT farmer_id, {_LATEST_CONTACT_COLUMNS}, request_id AS last_request_id,
    count(request_id) OVER (PARTITION BY farmer_id) AS valid_requests
FROM farmers f
LEFT JOIN (SELECT * FROM ({_validation_sql("update_farmer", _FARMER_FIELD_TYPES)}) WHERE fault IS NULL) c
    ON path_id = farmer_id
QUALIFY row_number() OVER (PARTITION BY farmer_id ORDER BY received_at DESC, request_id DESC) = 1"""

UPDATE_FARMERS = f"SELECT * EXCLUDE (valid_requests) FROM ({CHANGED_FARMERS})"

DELETE_PRODUCE = f"""
SELECT request_id, produce_id, CASE
    WHEN coalesce(produce_id, 0) <= 0 THEN 'VALIDATION_ERROR'
    WHEN produce_id IN (SELECT produce_id FROM produce)
        AND row_number() OVER (PARTITION BY produce_id ORDER BY received_at, request_id) = 1
    THEN 'DELETED' ELSE 'NOT_FOUND' END AS outcome
FROM {_calls("delete_produce")}"""

LOOKUP_FARMERS = f"""
SELECT request_id, r.farmer_id, if(f.farmer_id IS NULL, 'NOT_FOUND', 'FOUND') AS outcome,
    f.* EXCLUDE (farmer_id)
FROM {_calls("get_farmer")} r LEFT JOIN farmers f ON f.farmer_id = r.farmer_id"""


def _validated_lookup_sql(
    endpoint: str, table: str, id_column: str, replace_expr: str
) -> str:
    return f"""
    SELECT request_id, r.{id_column},
        CASE WHEN coalesce(r.{id_column}, 0) <= 0 THEN 'VALIDATION_ERROR'
            WHEN t.{id_column} IS NULL THEN 'NOT_FOUND' ELSE 'FOUND' END AS outcome,
        t.* EXCLUDE ({id_column})
    FROM {_calls(endpoint)} r
    LEFT JOIN (SELECT * REPLACE ({replace_expr}) FROM {table} WHERE {id_column} > 0) t
        ON t.{id_column} = r.{id_column}"""


_VERIFIED_COLUMN = "coalesce(verified, 0) <> 0 AS verified"

LOOKUP_BUYERS = _validated_lookup_sql(
    "get_buyer", "buyers", "buyer_id", _VERIFIED_COLUMN
)
LOOKUP_PRODUCE = _validated_lookup_sql(
    "get_produce", "produce", "produce_id", "harvest_date::VARCHAR AS harvest_date"
)

_PLACE_FILTERS = """coalesce(args.district, '') AS filter_district,
    coalesce(args.state, '') AS filter_state"""
_PLACE_PREDICATE = "filter_district IN ('', district) AND filter_state IN ('', state)"

LIST_MARKETS = f"""
SELECT s.*, row_number() OVER (PARTITION BY s ORDER BY market_id DESC) AS list_rank, m.*
FROM (SELECT DISTINCT {_PLACE_FILTERS} FROM {_calls("list_markets")}) s
JOIN markets m ON {_PLACE_PREDICATE}"""

SEARCH_BUYERS = f"""
WITH searches AS (
    SELECT DISTINCT {_PLACE_FILTERS}, coalesce(args.commodity, '') AS filter_commodity,
        coalesce(lower(args.verified), '') AS filter_verified
    FROM {_calls("list_buyers")}
    WHERE args.verified IS NULL OR lower(args.verified) IN ('true', 'false')
)
SELECT s.*, row_number() OVER (PARTITION BY s ORDER BY buyer_id DESC) AS list_rank,
    buyer_id, "name", phone, {_VERIFIED_COLUMN}
FROM searches s JOIN buyers b ON {_PLACE_PREDICATE}
WHERE CASE filter_verified WHEN 'true' THEN b.verified = 1 WHEN 'false' THEN b.verified = 0
        ELSE true END
    AND (filter_commodity = '' OR EXISTS (
        SELECT 1 FROM buyer_requirements w
        WHERE w.buyer_id = b.buyer_id AND w.commodity = filter_commodity))"""

_VALIDATED_READS = f"""
SELECT *, CASE WHEN fault IS NOT NULL THEN 'VALIDATION_ERROR'
    WHEN endpoint = 'get_market_prices' AND market_id NOT IN (SELECT market_id FROM markets)
    THEN 'NOT_FOUND' ELSE 'OK' END AS outcome
FROM (
    SELECT *, CASE
        WHEN endpoint = 'list_buyers'
            THEN CASE WHEN lower(args.verified) NOT IN ('true', 'false') THEN 'verified' END
        WHEN coalesce(market_id, 0) <= 0 THEN 'market_id'
        WHEN coalesce(wanted, '') = '' THEN 'commodity'
        WHEN args.date_from <> '' AND first_day IS NULL THEN 'date_from'
        WHEN args.date_to <> '' AND last_day IS NULL THEN 'date_to'
        WHEN first_day > last_day THEN 'date_range' END AS fault
    FROM (
        SELECT *, {strip("args.commodity")} AS wanted,
            {date("args.date_from")} AS first_day, {date("args.date_to")} AS last_day
        FROM {_calls("get_market_prices", "list_buyers")}))"""

CHECK_READ_REQUESTS = f"""
SELECT request_id, endpoint, outcome, if(outcome = 'NOT_FOUND', 'market_id', fault) AS error_field
FROM ({_VALIDATED_READS})"""

MARKET_PRICE_HISTORY = f"""
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY price_date DESC NULLS LAST, price_id)
    AS list_rank, p.*
FROM ({_VALIDATED_READS}) r JOIN market_prices p ON p.market_id = r.market_id AND p.commodity = wanted
WHERE endpoint = 'get_market_prices' AND outcome = 'OK'
    AND (first_day IS NULL OR price_date >= first_day)
    AND (last_day IS NULL OR price_date <= last_day)"""

BUYERS_FOR_PRODUCE = """
SELECT produce_id, count(DISTINCT buyer_id) AS buyer_count, max(buyer_id) AS newest_buyer_id
FROM produce LEFT JOIN farmers USING (farmer_id)
LEFT JOIN (
    SELECT buyer_id, state, commodity AS crop
    FROM buyers JOIN buyer_requirements USING (buyer_id) WHERE verified = 1
) USING (state, crop)
GROUP BY produce_id"""

ORPHAN_RECORDS = """
SELECT 'produce' AS child_table, produce_id AS child_id, farmer_id AS parent_id
FROM produce ANTI JOIN farmers USING (farmer_id)
UNION ALL
SELECT 'buyer_requirements', requirement_id, buyer_id
FROM buyer_requirements ANTI JOIN buyers USING (buyer_id)
UNION ALL
SELECT 'market_prices', price_id, market_id
FROM market_prices ANTI JOIN markets USING (market_id)"""

DUPLICATE_PHONES = f"""
SELECT *, count(*) OVER same_phone AS holders, min(account_id) OVER same_phone AS first_account_id
FROM (
    SELECT 'farmer' AS account_type, farmer_id AS account_id, {strip("phone")} AS phone FROM farmers
    UNION ALL SELECT 'buyer', buyer_id, {strip("phone")} FROM buyers)
WHERE phone <> '' WINDOW same_phone AS (PARTITION BY account_type, phone) QUALIFY holders > 1"""

LOAD_MARKET_PRICES = """
WITH resolved AS (
    SELECT *,
        (SELECT min(market_id) FROM markets m
         WHERE m.market_name = r.market AND m.district = r.district AND m.state = r.state)
        AS market_id,
        (commodity IS NOT NULL AND arrival_date IS NOT NULL AND min_price > 0
            AND modal_price BETWEEN min_price AND max_price) IS TRUE AS sound
    FROM price_records r
)
SELECT record_id, market_id, CASE
    WHEN NOT sound THEN 'invalid'
    WHEN market_id IS NULL THEN 'unknown_market'
    WHEN EXISTS (SELECT 1 FROM market_prices p WHERE p.market_id = r.market_id
        AND p.commodity = r.commodity AND p.price_date = r.arrival_date) THEN 'present'
    WHEN record_id > min(record_id) OVER (PARTITION BY sound, market_id, commodity, arrival_date)
    THEN 'duplicate' ELSE 'inserted' END AS outcome
FROM resolved r"""
