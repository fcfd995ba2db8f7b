"""DuckDB equivalents of the shared column functions.

Each package has a ``sql`` module that defines its jobs' expected results as plain DuckDB queries
over the input tables. Jobs never run these queries; tests use them as a reference implementation.
"""

NAME_COLUMNS = "state, district, market, commodity, variety, grade"
PRICE_COLUMNS = "min_price, max_price, modal_price"
REPORT_COLUMNS = f"{NAME_COLUMNS}, arrival_date, {PRICE_COLUMNS}, commodity_code"

SEASON = """CASE WHEN month(arrival_date) IN (12, 1, 2) THEN 'Winter'
    WHEN month(arrival_date) <= 5 THEN 'Summer'
    WHEN month(arrival_date) <= 9 THEN 'Monsoon' ELSE 'Post-Monsoon' END"""

SPLIT = """CASE WHEN year(arrival_date) <= 2024 THEN 'train'
    WHEN year(arrival_date) = 2025 THEN 'validation'
    WHEN year(arrival_date) >= 2026 THEN 'test' END"""

YEAR_AND_MONTH = (
    'year(arrival_date)::INT AS "year", month(arrival_date)::INT AS "month"'
)

CALENDAR = f"""{YEAR_AND_MONTH}, day(arrival_date)::INT AS "day",
    (isodow(arrival_date) - 1)::INT AS day_of_week, dayofyear(arrival_date)::INT AS day_of_year,
    quarter(arrival_date)::INT AS "quarter" """

CYCLIC = """round(sin(2 * pi() * month(arrival_date) / 12), 9) + 0 AS month_sin,
    round(cos(2 * pi() * month(arrival_date) / 12), 9) + 0 AS month_cos,
    round(sin(2 * pi() * dayofyear(arrival_date) / 365), 9) + 0 AS day_of_year_sin,
    round(cos(2 * pi() * dayofyear(arrival_date) / 365), 9) + 0 AS day_of_year_cos"""

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def decimal(text: str) -> str:
    """Return SQL that parses a finite decimal. Invalid input becomes null."""
    number = f"TRY_CAST({text} AS DOUBLE)"
    is_valid = f"regexp_full_match({text}, '{DECIMAL}') AND isfinite({number})"
    return f"CASE WHEN {is_valid} THEN {number} END"


def date(text: str, *formats: str) -> str:
    """Return SQL that parses a date in any of ``formats`` (default yyyy-m-d), or null if invalid."""
    cases = []
    for date_format in formats or ("%Y-%m-%d",):
        pattern = (
            date_format.replace("%Y", r"\d{4}")
            .replace("%m", r"\d\d?")
            .replace("%d", r"\d\d?")
        )
        cases.append(
            f"WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '{date_format}')"
        )
    return f"(CASE WHEN contains({text}, '0000') THEN NULL {' '.join(cases)} END)::DATE"


def metric_aggregates(actual: str, abs_error: str, prefix: str = "") -> str:
    """Return SQL for the mae, rmse and r2 aggregates."""
    mse = f"avg({abs_error} * {abs_error})"
    return f"""avg({abs_error}) AS {prefix}mae, sqrt({mse}) AS {prefix}rmse,
        CASE WHEN min({actual}) < max({actual}) THEN 1 - {mse} / var_pop({actual}) END
        AS {prefix}r2"""
