"""Build reason codes and error messages for rejected API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.marketplace import calls as api

REJECTED_OUTCOMES = (
    api.VALIDATION_ERROR,
    api.NOT_FOUND,
    api.DUPLICATE_RESOURCE,
    api.DATABASE_ERROR,
)

REJECTION_COLUMNS = (
    *api.ARRIVAL_ORDER,
    "outcome",
    "reason",
    "error_fields",
    "faults",
    "message",
    "body",
)

# Message template for each reason code, with a placeholder for the error fields.
_MESSAGE_TEMPLATES = {
    "bad_body": "The %s of the call must be a JSON object with at least one member.",
    "missing": "A value is required for: %s.",
    "invalid": "The %s is not acceptable.",
    "unknown": "Nothing is known under this %s.",
    "phone_taken": "This %s already belongs to another account.",
}

# Hints describing valid input, mapped to the fields they apply to.
_FIELD_HINTS = {
    "Give ten digits, the first from 6 to 9.": ("phone",),
    "Give a whole number above 0.": tuple(api.ID_COLUMNS.values()),
    "Give a number above 0.": ("quantity", "required_quantity"),
    "Give a number that is not negative.": ("expected_price", "offered_price"),
    "Give a real day as yyyy-mm-dd.": ("harvest_date", "date_from", "date_to"),
    "The first day must not lie after the last.": ("date_range",),
    "Give true or false.": ("verified",),
}


def explain_rejections(outcomes: DataFrame) -> DataFrame:
    """Return rejected requests with a ``reason`` and a ``message`` listing their ``error_fields``.

    ``outcomes`` must have an ``incomplete`` column that flags requests missing a required value.
    """
    outcome = F.col("outcome")
    error_fields = F.col("error_fields")
    reason = (
        F.when(outcome == api.NOT_FOUND, "unknown")
        .when(outcome != api.VALIDATION_ERROR, "phone_taken")
        .when(error_fields == "body", "bad_body")
        .when(F.col("incomplete"), "missing")
        .otherwise("invalid")
    )
    rejected = outcomes.filter(outcome.isin(*REJECTED_OUTCOMES)).withColumn(
        "reason", reason
    )

    reason, field_list = F.col("reason"), F.replace(
        error_fields, F.lit(","), F.lit(", ")
    )
    reason_messages = (
        F.when(reason == code, F.format_string(template, field_list))
        for code, template in _MESSAGE_TEMPLATES.items()
    )
    hint = F.coalesce(
        *(
            F.when(error_fields.isin(*names), text)
            for text, names in _FIELD_HINTS.items()
        )
    )
    message = F.concat_ws(" ", *reason_messages, F.when(reason == "invalid", hint))
    return rejected.withColumn("message", message)


def prepare_search_outcomes(validated: DataFrame) -> DataFrame:
    """Return validated searches with the columns that ``explain_rejections`` requires."""
    renamed = validated.withColumnRenamed("error_field", "error_fields")
    return renamed.withColumn("incomplete", F.col("error_fields") == "commodity")
