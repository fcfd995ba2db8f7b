"""Price report columns and input table schemas."""

NAME_COLUMNS = ("state", "district", "market", "commodity", "variety", "grade")
PRICE_COLUMNS = ("min_price", "max_price", "modal_price")
REPORT_FIELDS = (*NAME_COLUMNS, "arrival_date", *PRICE_COLUMNS, "commodity_code")
CONTACT_FIELDS = ("name", "phone", "location", "district", "state")

# Unique keys that distinguish duplicate reports: source file and line if raw, record ID if archived.
LINEAGE_COLUMNS = ("source_file", "line_no")
RECORD_ID = ("record_id",)
REQUEST_ID = ("request_id",)

# Feeds exported through XML use this escape for spaces in column names such as 'Min Price'.
ESCAPED_SPACE = "_x0020_"


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "price_file_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "raw_prices": {
        "source_file": "string",
        "line_no": "bigint",
        "received_at": "timestamp_ntz",
        **_string_columns(*REPORT_FIELDS),
    },
    "price_records": {
        "record_id": "bigint",
        **_string_columns(*NAME_COLUMNS),
        "arrival_date": "date",
        **dict.fromkeys(PRICE_COLUMNS, "double"),
        "commodity_code": "int",
        "loaded_at": "timestamp_ntz",
    },
    "forecast_log": {
        "forecast_id": "bigint",
        **_string_columns("model_name", *NAME_COLUMNS),
        "arrival_date": "date",
        "actual_price": "double",
        "predicted_price": "double",
    },
    "prediction_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        **_string_columns(*NAME_COLUMNS, "price_date"),
    },
    "markets": {
        "market_id": "bigint",
        **_string_columns("market_name", "location", "district", "state"),
    },
    "market_prices": {
        "price_id": "bigint",
        "market_id": "bigint",
        "commodity": "string",
        "price_date": "date",
        **dict.fromkeys(PRICE_COLUMNS, "double"),
        "arrival_quantity": "double",
        "unit": "string",
    },
    "farmers": {"farmer_id": "bigint", **_string_columns(*CONTACT_FIELDS)},
    "buyers": {
        "buyer_id": "bigint",
        **_string_columns(*CONTACT_FIELDS, "buyer_type"),
        "verified": "int",
    },
    "buyer_requirements": {
        "requirement_id": "bigint",
        "buyer_id": "bigint",
        "commodity": "string",
        "required_quantity": "double",
        "unit": "string",
        "offered_price": "double",
        "quality_requirement": "string",
    },
    "produce": {
        "produce_id": "bigint",
        "farmer_id": "bigint",
        "crop": "string",
        "quantity": "double",
        "unit": "string",
        "expected_price": "double",
        "harvest_date": "date",
        "quality": "string",
    },
    "api_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "endpoint": "string",
        **dict.fromkeys(("farmer_id", "buyer_id", "produce_id", "market_id"), "bigint"),
        "args": (
            "struct<district:string,state:string,commodity:string,"
            "verified:string,date_from:string,date_to:string>"
        ),
        "body": "string",
    },
}
TABLE_SCHEMAS["session_requests"] = TABLE_SCHEMAS["api_requests"]


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[table].items()
    )
