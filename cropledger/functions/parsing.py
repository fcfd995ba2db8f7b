"""Strict string parsers. Invalid input becomes null, whether or not ANSI mode is enabled.

Spark's casts alone are too lenient for validation: they accept '1.0f', 'NaN' and a bare year.
Leading and trailing whitespace is ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?[0-9]++"
POSITIVE_INTEGER = r"0*+[1-9][0-9]*+"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_DAY_FIRST_DATE = r"(?<d>[0-9]{1,2})(?<mark>[/-])(?<m>[0-9]{1,2})\k<mark>(?<y>[0-9]{4})"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the text fully matches the pattern, ignoring surrounding whitespace."""
    return text.rlike(_full_match_pattern(pattern))


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal, with optional sign and exponent, as a double."""
    number = _cast_if_matches(text, DECIMAL, "double")
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal with no fractional part ('7', '7.0', '7e2') as a 32-bit int."""
    number = _cast_if_matches(text, DECIMAL, "double")
    return F.when(number % 1 == 0, number.try_cast("int"))


def parse_id(text: Column) -> Column:
    """Parse a positive integer in ASCII digits as a 64-bit bigint."""
    return _cast_if_matches(text, POSITIVE_INTEGER, "bigint")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-m-d format."""
    return _cast_if_matches(text, _ISO_DATE, "date")


def parse_report_date(text: Column) -> Column:
    """Parse a valid calendar date in d/m/yyyy, d-m-yyyy or yyyy-m-d format."""
    return parse_iso_date(
        F.regexp_replace(text, _full_match_pattern(_DAY_FIRST_DATE), "${y}-${m}-${d}")
    )


def _full_match_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    # Null out non-matching values first: a failed cast is slow because it throws and catches.
    return F.nullif(
        F.regexp_extract(text, _full_match_pattern(pattern), 1), F.lit("")
    ).try_cast(data_type)
