"""DuckDB SQL equivalents of the cleaning jobs."""

from cropledger.functions.sql import (
    DECIMAL,
    NAME_COLUMNS,
    PRICE_COLUMNS,
    REPORT_COLUMNS,
    YEAR_AND_MONTH,
    date,
    decimal,
    strip,
)

_NAMES, _PRICES, _FIELDS = (
    columns.split(", ") for columns in (NAME_COLUMNS, PRICE_COLUMNS, REPORT_COLUMNS)
)

_CODE = decimal(strip("commodity_code"))
_CAST_EXPRESSIONS = {
    **{name: f"nullif({strip(name)}, '')" for name in _NAMES},
    "arrival_date": date(strip("arrival_date"), "%d/%m/%Y", "%d-%m-%Y", "%Y-%m-%d"),
    **{price: decimal(strip(price)) for price in _PRICES},
    "commodity_code": f"CASE WHEN {_CODE} % 1 = 0 THEN TRY_CAST({_CODE} AS INT) END",
}


def _cast_fields(table: str, fields: list[str]) -> str:
    return f"SELECT * REPLACE ({', '.join(f'{_CAST_EXPRESSIONS[f]} AS {f}' for f in fields)}) FROM {table}"


def classify_rows(table: str) -> str:
    """Build a query that casts each report and labels it with the first rule it violates."""
    return f"""
    SELECT *, CASE
        WHEN arrival_date IS NULL THEN 'bad_date'
        WHEN (state || district || market || commodity) IS NULL
            OR min_price IS NULL OR max_price IS NULL OR modal_price IS NULL THEN 'missing'
        WHEN least({PRICE_COLUMNS}) <= 0 THEN 'non_positive'
        WHEN modal_price NOT BETWEEN min_price AND max_price THEN 'bad_range' END AS fault
    FROM ({_cast_fields(table, _FIELDS)})"""


CLASSIFIED_ROWS = classify_rows("raw_prices")

VIOLATION_COUNTS = """count(*) AS total_rows,
    count(*) FILTER (fault = 'bad_date') AS invalid_dates,
    count(*) FILTER (fault IN ('bad_date', 'missing')) AS missing_rows,
    count(*) FILTER (fault = 'non_positive') AS non_positive_rows,
    count(*) FILTER (fault = 'bad_range') AS bad_range_rows"""

_ROWS_WITH_REJECT_REASON = f"""
SELECT *, coalesce(fault, CASE WHEN row_number() OVER copies > 1 THEN 'duplicate' END) AS reason,
    first_value(source_file) OVER copies AS first_file,
    first_value(line_no) OVER copies AS first_line
FROM ({CLASSIFIED_ROWS})
WINDOW copies AS (PARTITION BY {REPORT_COLUMNS} ORDER BY source_file, line_no)"""

CLEAN_PRICES = f"SELECT source_file, line_no, {REPORT_COLUMNS} FROM ({_ROWS_WITH_REJECT_REASON}) WHERE reason IS NULL"

CLEANING_REPORT = f"""
SELECT {VIOLATION_COUNTS}, count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
    count(*) FILTER (reason IS NULL) AS clean_rows
FROM ({_ROWS_WITH_REJECT_REASON})"""

REJECTED_PRICE_ROWS = f"""
SELECT source_file, line_no, reason,
    CASE WHEN reason = 'duplicate' THEN first_file END AS kept_file,
    CASE WHEN reason = 'duplicate' THEN first_line END AS kept_line
FROM ({_ROWS_WITH_REJECT_REASON}) WHERE reason IS NOT NULL"""

CLEAN_PRICES_STRICT = f"""
WITH firsts AS (
    SELECT * FROM raw_prices
    QUALIFY row_number() OVER (PARTITION BY {REPORT_COLUMNS} ORDER BY source_file, line_no) = 1
), complete AS (
    SELECT * FROM ({_cast_fields("firsts", ["arrival_date", *_PRICES])})
    WHERE arrival_date IS NOT NULL AND min_price > 0 AND modal_price BETWEEN min_price AND max_price
        AND {" AND ".join(f"length({name}) > 0" for name in (*_NAMES, "commodity_code"))}
)
SELECT source_file, line_no, {", ".join(f"{strip(name)} AS {name}" for name in _NAMES)},
    arrival_date, {PRICE_COLUMNS}, commodity_code, {YEAR_AND_MONTH}, day(arrival_date)::INT AS "day"
FROM complete"""

RAW_NULL_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS column_name, count(*) FILTER (trimmed IS NULL) AS null_values,
        count(*) FILTER (trimmed = '') AS blank_values,
        count(*) FILTER (trimmed <> '' AND typed IS NULL) AS unreadable_values,
        count(typed) AS usable_values
    FROM (SELECT {strip(field)} AS trimmed, {cast_expr} AS typed FROM raw_prices)"""
    for field, cast_expr in _CAST_EXPRESSIONS.items()
)

MERGE_PRICE_DELIVERIES = f"""
WITH versions AS (
    (SELECT {REPORT_COLUMNS}, false AS delivered FROM price_records
     WHERE (state || district || market || commodity) IS NOT NULL AND arrival_date IS NOT NULL
     QUALIFY row_number() OVER (
        PARTITION BY {NAME_COLUMNS}, arrival_date ORDER BY loaded_at DESC, record_id DESC) = 1)
    UNION ALL
    (SELECT {REPORT_COLUMNS}, true FROM ({_ROWS_WITH_REJECT_REASON}) WHERE reason IS NULL
     QUALIFY row_number() OVER (PARTITION BY {NAME_COLUMNS}, arrival_date
        ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1)
)
SELECT {REPORT_COLUMNS}, CASE
    WHEN count(*) OVER (PARTITION BY {REPORT_COLUMNS}) = 2 THEN 'unchanged'
    WHEN count(*) OVER (PARTITION BY {NAME_COLUMNS}, arrival_date) = 2 THEN 'updated'
    WHEN delivered THEN 'inserted' ELSE 'kept' END AS "action"
FROM versions
QUALIFY row_number() OVER (PARTITION BY {NAME_COLUMNS}, arrival_date ORDER BY delivered DESC) = 1"""

# One row per field of each line in the input files.
CELLS = """
SELECT file_path, line_no, column_no,
    CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END AS cell
FROM (
    SELECT file_path, line_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_no
    FROM (
        SELECT *, regexp_extract_all(
            ',' || CASE WHEN line_no = 1 THEN ltrim(line_text, chr(65279)) ELSE line_text END,
            ',("(?:[^"]|"")*"|[^,]*)', 1) AS cells
        FROM price_file_lines WHERE line_no = 1 OR line_text <> ''))"""

HEADERS = [field.title() for field in _FIELDS]

CHECK_FILE_HEADERS = f"""
WITH headers AS (
    SELECT file_path, list(replace(cell, '_x0020_', '_')) AS present
    FROM ({CELLS}) WHERE line_no = 1 GROUP BY file_path
), checked AS (
    SELECT file_path,
        [wanted FOR wanted IN {HEADERS} IF NOT list_contains(present, wanted)] AS lacking,
        CASE WHEN NOT ends_with(file_path, '.csv')
            OR ends_with('/' || file_path, '/clean_market_prices.csv') THEN 'skipped'
        WHEN list_has_all(present, {HEADERS}) THEN 'accepted' ELSE 'refused' END AS status
    FROM headers
)
SELECT file_path, status,
    CASE WHEN status = 'refused' THEN array_to_string(lacking, ',') END AS missing_columns,
    (SELECT count(*) FROM price_file_lines l
     WHERE l.file_path = checked.file_path AND line_no > 1 AND line_text <> '') AS data_lines
FROM checked"""

_PIVOTED_COLUMNS = ", ".join(
    f"nullif(max(cell) FILTER (heading = '{name}'), '') AS {name.lower()}"
    for name in HEADERS
)

_FILE_RECORDS = f"""
WITH cells AS ({CELLS}), layout AS (
    SELECT file_path, replace(cell, '_x0020_', '_') AS heading, min(column_no) AS column_no
    FROM cells WHERE line_no = 1 GROUP BY ALL
)
SELECT file_path, line_no, {_PIVOTED_COLUMNS}
FROM cells JOIN layout USING (file_path, column_no) JOIN ({CHECK_FILE_HEADERS}) USING (file_path)
WHERE line_no > 1 AND status = 'accepted'
GROUP BY file_path, line_no"""

READ_PRICE_FILES = f"SELECT file_path, {REPORT_COLUMNS} FROM ({_FILE_RECORDS})"

_VALID_FILE_RECORDS = (
    f"FROM ({classify_rows(f'({_FILE_RECORDS})')}) WHERE fault IS NULL"
)

CLEAN_PRICE_FILES = f"SELECT DISTINCT {REPORT_COLUMNS} {_VALID_FILE_RECORDS}"

IMPORT_PRICE_FILES = f"""
SELECT row_number() OVER (ORDER BY min((file_path, line_no))) AS record_id, {REPORT_COLUMNS}
{_VALID_FILE_RECORDS} GROUP BY {REPORT_COLUMNS}"""

INSPECT_PRICE_FILES = f"""
WITH cells AS ({CELLS}), shown AS (
    SELECT file_path, line_no FROM price_file_lines WHERE line_no > 1 AND line_text <> ''
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) <= 5
), previews AS (
    SELECT h.file_path, h.column_no::INT AS column_no, h.cell AS column_name, s.line_no,
        CASE WHEN s.line_no IS NOT NULL THEN coalesce(c.cell, '') END AS shown_value,
        nullif({strip("c.cell")}, '') AS written
    FROM cells h
    LEFT JOIN shown s ON s.file_path = h.file_path
    LEFT JOIN cells c
        ON c.file_path = h.file_path AND c.line_no = s.line_no AND c.column_no = h.column_no
    WHERE h.line_no = 1 AND ends_with(h.file_path, '.csv')
)
SELECT file_path, column_no, column_name,
    CASE WHEN count(written) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(written, '[+-]?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(written, '{DECIMAL}')) THEN 'decimal'
        ELSE 'text' END AS inferred_type,
    string_agg(shown_value, '|' ORDER BY line_no) AS preview
FROM previews GROUP BY file_path, column_no, column_name"""
