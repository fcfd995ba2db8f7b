"""Tests comparing column functions with plain Python equivalents on generated inputs."""

import math
import re
import sys
from datetime import date, datetime, timedelta

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cropledger.functions import dates, parsing
from cropledger.functions.prices import from_log_price
from cropledger.functions.text import WHITE_SPACE, strip
from cropledger.operators.columns import alias_columns

batch_settings = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)


def given_batches(strategy):
    return given(st.lists(strategy, min_size=200, max_size=200))


def apply(spark, column_func, values, arrow_type=pa.string()) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, arrow_type)}))
    return df.select(column_func(F.col("value"))).toArrow()[0].to_pylist()


def test_whitespace_matches_unicode_definition():
    python_whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


@batch_settings
@given_batches(
    st.text(WHITE_SPACE + "aaaa!~~\x00\x7féह\N{ZERO WIDTH SPACE}", max_size=5)
)
def test_strip_matches_python(spark, texts):
    assert apply(spark, strip, texts) == [text.strip(WHITE_SPACE) for text in texts]


@batch_settings
@given_batches(st.text("0011999.e+- f\t", max_size=6))
def test_number_parsing_matches_python(spark, texts):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    expected_floats = list(map(parse_finite_float, texts))
    expected_ints = [
        n if n is not None and n % 1 == 0 and abs(n) < 2**31 else None
        for n in expected_floats
    ]
    assert apply(spark, parsing.parse_decimal, texts) == expected_floats
    assert apply(spark, parsing.parse_whole_number, texts) == expected_ints


_DATE_PARTS = st.sampled_from(
    ["0", "2", "02", "12", "13", "29", "31", "002", "0000", "1900", "2024"]
)
_DATE_SEPARATORS = st.sampled_from("--/")


@batch_settings
@given_batches(
    st.tuples(
        _DATE_PARTS, _DATE_SEPARATORS, _DATE_PARTS, _DATE_SEPARATORS, _DATE_PARTS
    ).map("".join)
)
def test_report_date_parsing_matches_python(spark, texts):
    def parse_date(text):
        for date_format in ("%d/%m/%Y", "%d-%m-%Y", "%Y-%m-%d"):
            if re.search(r"\d{4}", text):
                try:
                    return datetime.strptime(text, date_format).date()
                except ValueError:
                    continue
        return None

    assert apply(spark, parsing.parse_report_date, texts) == list(
        map(parse_date, texts)
    )


def test_date_features_for_every_day_of_leap_year(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]

    def build_features(date_col):
        labels = {
            "season": dates.season(date_col),
            "year_month": dates.year_month(date_col),
        }
        return F.struct(
            *alias_columns(
                dates.calendar_features(date_col)
                | dates.cyclic_features(date_col)
                | labels
            )
        )

    for day_of_year, (day, row) in enumerate(
        zip(days, apply(spark, build_features, days, pa.date32())), 1
    ):
        assert (row["day_of_week"], row["day_of_year"]) == (day.weekday(), day_of_year)
        assert day.month in dates.SEASONS[row["season"]]
        assert row["year_month"] == f"{day:%Y-%m}"
        assert math.isclose(
            row["day_of_year_sin"], math.sin(math.tau * day_of_year / 365), abs_tol=1e-9
        )
        assert math.isclose(
            row["month_cos"], math.cos(math.tau * day.month / 12), abs_tol=1e-9
        )


def test_from_log_price_is_never_negative(spark):
    assert apply(spark, from_log_price, [-3.0, 0.0, None], pa.float64()) == [
        0.0,
        0.0,
        None,
    ]
