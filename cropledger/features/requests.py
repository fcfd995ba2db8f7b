"""Frequency features for user-entered prediction requests, tolerant of case and whitespace."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.features.encodings import EncodingMaps
from cropledger.features.matrices import (
    FREQUENCY_FEATURE_SET,
    with_numeric_date_features,
)
from cropledger.functions.parsing import parse_iso_date
from cropledger.functions.text import normalize_name, strip, strip_to_null
from cropledger.operators.columns import with_columns_evaluated_once
from cropledger.operators.lookup import LookupTable
from cropledger.schemas import NAME_COLUMNS, REQUEST_ID
from cropledger.sources.scratch import materialize


class RequestEncoder:
    """Encodes names by exact match, falling back to a trimmed, case-insensitive match.

    The lookup tables are built once, so an encoder can be reused across batches of requests.
    """

    def __init__(self, frequencies: EncodingMaps, commodity_codes: DataFrame):
        max_frequency_df = frequencies.table.groupBy(
            "feature", normalize_name("category").alias("category")
        ).agg(F.max("frequency").alias("frequency"))
        self._exact = frequencies
        self._similar = replace(frequencies, table=materialize(max_frequency_df))
        self._exact_codes = LookupTable.derived(
            commodity_codes.select(
                "commodity",
                F.col("commodity_code").alias("exact_code"),
                F.lit(True).alias("known"),
            )
        )
        self._similar_codes = LookupTable.derived(
            commodity_codes.groupBy(normalize_name("commodity").alias("commodity")).agg(
                F.min_by("commodity_code", "first_seen").alias("similar_code")
            )
        )

    def encode(self, requests_df: DataFrame) -> DataFrame:
        """Return each request's ``status`` and frequency features, which are null unless 'ok'."""
        cleaned_cols = {name: strip_to_null(name) for name in NAME_COLUMNS}
        cleaned_cols["arrival_date"] = parse_iso_date(strip("price_date"))
        df = with_columns_evaluated_once(requests_df, cleaned_cols)
        df = self._exact.encode(
            df, {name: f"exact_{name}" for name in NAME_COLUMNS}, REQUEST_ID
        )
        df = self._exact_codes.join(df, ["commodity"], "left", identity=REQUEST_ID)

        df = df.withColumns({name: F.lower(name) for name in NAME_COLUMNS})
        df = self._similar.encode(
            df, {name: f"similar_{name}" for name in NAME_COLUMNS}, REQUEST_ID
        )
        df = self._similar_codes.join(df, ["commodity"], "left", identity=REQUEST_ID)

        output_cols = FREQUENCY_FEATURE_SET.encoded
        best_matches = {
            output_cols[name]: F.coalesce(
                F.nullifzero(f"exact_{name}"), f"similar_{name}"
            )
            for name in NAME_COLUMNS
        }
        code = F.when(F.col("known"), F.col("exact_code")).otherwise(
            F.col("similar_code")
        )
        df = df.withColumns(best_matches | {"commodity_code": code})
        derived_cols = {
            feature: column
            for feature, column in output_cols.items()
            if feature not in NAME_COLUMNS
        }
        status = (
            F.when(F.col("arrival_date").isNull(), "bad_date")
            .when(F.col("commodity_code").isNull(), "unknown_commodity")
            .otherwise("ok")
        )
        df = self._exact.encode(df, derived_cols, REQUEST_ID)
        df = with_numeric_date_features(df).withColumn("status", status)
        is_valid = F.col("status") == "ok"
        features = (
            F.when(is_valid, F.col(column)).alias(column)
            for column in FREQUENCY_FEATURE_SET.columns
        )
        return df.select("request_id", "status", *features)
