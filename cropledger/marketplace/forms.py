"""JSON body schemas for write requests, and batch validation against them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.functions.parsing import (
    POSITIVE_INTEGER,
    matches_pattern,
    parse_decimal,
    parse_id,
    parse_iso_date,
)
from cropledger.functions.text import is_blank
from cropledger.marketplace.calls import ID_COLUMNS
from cropledger.operators.columns import with_columns_evaluated_once

# A mobile number: ten digits, the first from 6 to 9.
PHONE_PATTERN = "[6-9][0-9]{9}"

_NON_EMPTY_OBJECT_PATTERN = r'(?s)\A\s*+\{\s*+".*\}\s*+\z'

# Captures everything since the previous match, skipping over strings, then a numeric field value.
_JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+[-0-9]))*+:\s*+)([-+.0-9eE]++)'
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


@dataclass(frozen=True)
class Field:
    """A required JSON field. Its raw value must pass ``check``; ``parse``, if set, converts it."""

    name: str
    check: Callable[[Column], Column] | None = None
    parse: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Form:
    """The schema of a request body that inserts a row into ``table``. If ``parent`` is set, the row
    must reference a row in that table; otherwise it is an account, whose phone must be unique.
    """

    endpoint: str
    table: str
    fields: tuple[Field, ...]
    parent: str | None = None

    @property
    def id_column(self) -> str:
        return ID_COLUMNS[self.table]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]


def _id(name: str) -> Field:
    return Field(name, lambda text: matches_pattern(text, POSITIVE_INTEGER), parse_id)


def _quantity_field(name: str) -> Field:
    return Field(name, lambda text: parse_decimal(text) > 0, parse_decimal)


def _price_field(name: str) -> Field:
    return Field(name, lambda text: parse_decimal(text) >= 0, parse_decimal)


def _date_field(name: str) -> Field:
    return Field(name, lambda text: parse_iso_date(text).isNotNull(), parse_iso_date)


_CONTACT_FIELDS = (
    Field("name"),
    Field("phone", lambda text: matches_pattern(text, PHONE_PATTERN)),
    Field("location"),
    Field("district"),
    Field("state"),
)
FARMER_FORM = Form("create_farmer", "farmers", _CONTACT_FIELDS)
BUYER_FORM = Form("create_buyer", "buyers", (*_CONTACT_FIELDS, Field("buyer_type")))
PRODUCE_FORM = Form(
    "create_produce",
    "produce",
    (
        _id("farmer_id"),
        Field("crop"),
        _quantity_field("quantity"),
        Field("unit"),
        _price_field("expected_price"),
        _date_field("harvest_date"),
        Field("quality"),
    ),
    parent="farmers",
)
REQUIREMENT_FORM = Form(
    "create_requirement",
    "buyer_requirements",
    (
        _id("buyer_id"),
        Field("commodity"),
        _quantity_field("required_quantity"),
        Field("unit"),
        _price_field("offered_price"),
        Field("quality_requirement"),
    ),
    parent="buyers",
)


def validate(requests: DataFrame, form: Form) -> DataFrame:
    """Add the form's typed fields and validation error columns. Supports streaming DataFrames.

    ``error_fields`` is null for a valid request and otherwise reports the first failure: 'body' if
    the body is not a non-empty JSON object, else all missing fields, else the first invalid field.
    ``faults`` lists everything the client must fix, and ``incomplete`` flags missing fields.
    """
    parsed_df = with_columns_evaluated_once(requests, {"parsed": _parse_body(form)})
    payload = F.get("parsed.values", 0)

    def is_invalid(field: Field) -> Column:
        text = payload[field.name]
        return ~F.coalesce(field.check(text), F.lit(False)) & ~is_blank(text)

    def parse_field(field: Field) -> Column:
        return field.parse(payload[field.name]) if field.parse else payload[field.name]

    def get_flagged_names(flags: dict[str, Column]) -> Column:
        names = (F.when(flag, name).otherwise("") for name, flag in flags.items())
        return F.array_remove(F.array(*names), "")

    has_single_element = F.col("parsed.malformed").isNull() & (
        F.size("parsed.values") == 1
    )
    check_columns = {
        "readable": F.col("body").rlike(_NON_EMPTY_OBJECT_PATTERN)
        & has_single_element
        & _is_single_json_value(),
        "missing": get_flagged_names(
            {name: is_blank(payload[name]) for name in form.field_names}
        ),
        "invalid": get_flagged_names(
            {field.name: is_invalid(field) for field in form.fields if field.check}
        ),
    }
    checked_df = with_columns_evaluated_once(
        parsed_df,
        check_columns | {field.name: parse_field(field) for field in form.fields},
    )
    is_well_formed = F.col("readable")
    first_failure = F.when(
        F.size("missing") > 0, F.array_join("missing", ",")
    ).otherwise(F.get("invalid", 0))
    error_columns = {
        "error_fields": F.when(is_well_formed, first_failure).otherwise("body"),
        "faults": F.when(is_well_formed, F.concat("missing", "invalid")).otherwise(
            F.lit(["body"])
        ),
        "incomplete": is_well_formed & (F.size("missing") > 0),
    }
    return checked_df.withColumns(error_columns).drop("parsed", *check_columns)


def is_valid() -> Column:
    """Return whether a request passed ``validate``."""
    return F.col("error_fields").isNull()


def _parse_body(form: Form) -> Column:
    """Parse the body as the elements of a ``values`` array. Numbers keep their original text."""
    fields_ddl = ", ".join(f"{name}: string" for name in form.field_names)
    body_with_quoted_numbers = F.regexp_replace("body", _JSON_NUMBER_PATTERN, '$1"$2"')
    return F.from_json(
        F.concat(F.lit('{"values": ['), body_with_quoted_numbers, F.lit("]}")),
        f"values array<struct<{fields_ddl}>>, malformed string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_value() -> Column:
    """Return whether the raw body also parses when wrapped as a field value in a JSON object.

    Spark ignores anything after the first JSON value. Trailing text in the body could close either
    the array wrapper or the object wrapper, but never both.
    """
    wrapped = F.concat(F.lit('{"value": '), "body", F.lit("}"))
    parsed = F.from_json(
        wrapped, "value string, malformed string", _STRICT_JSON_OPTIONS
    )
    return parsed["malformed"].isNull()
