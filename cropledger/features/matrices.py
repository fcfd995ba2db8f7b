"""Feature matrices for model training.

No feature is derived from min_price or max_price: they are reported together with the modal
price and would leak the target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.features import encodings
from cropledger.features.encodings import (
    CATEGORICAL_FEATURES,
    INTERACTION_PAIRS,
    EncodingMaps,
)
from cropledger.functions import dates
from cropledger.functions.dates import CALENDAR_FEATURES, CYCLIC_FEATURES
from cropledger.schemas import RECORD_ID


def with_date_features(df: DataFrame) -> DataFrame:
    """Drop rows with a null date and add calendar features, ``season`` and ``year_month``."""
    date = F.col("arrival_date")
    period_cols = {"season": dates.season(date), "year_month": dates.year_month(date)}
    return df.filter(date.isNotNull()).withColumns(
        dates.calendar_features(date) | period_cols
    )


def with_numeric_date_features(df: DataFrame) -> DataFrame:
    """Add calendar and cyclic features derived from ``arrival_date``."""
    date = F.col("arrival_date")
    return df.withColumns(dates.calendar_features(date) | dates.cyclic_features(date))


@dataclass(frozen=True)
class FeatureSet:
    """A model's inputs: the encoding fit function, its output columns and the feature order."""

    name: str
    learn_maps: Callable[[DataFrame, Sequence[str]], EncodingMaps]
    encoded: Mapping[str, str]
    columns: tuple[str, ...]

    def learn(self, training_df: DataFrame) -> EncodingMaps:
        """Fit this feature set's encoding maps on the training data."""
        return self.learn_maps(training_df, tuple(self.encoded))

    def build(
        self, df: DataFrame, maps: EncodingMaps, identity: Sequence[str] = RECORD_ID
    ) -> DataFrame:
        """Add the feature columns, keeping the original categorical columns."""
        return with_numeric_date_features(maps.encode(df, self.encoded, identity))

    def matrix(self, df: DataFrame, maps: EncodingMaps) -> DataFrame:
        """Build the feature matrix: record id, split, ordered features and target price."""
        return self.build(df, maps).select(
            "record_id", "split", *self.columns, "modal_price"
        )


def _suffixed_columns(features: Sequence[str], suffix: str) -> dict[str, str]:
    return {feature: f"{feature}_{suffix}" for feature in features}


_ID_COLUMNS = _suffixed_columns(CATEGORICAL_FEATURES, "id")
_TARGET_ENCODED_COLUMNS = _suffixed_columns(CATEGORICAL_FEATURES, "te")
_INTERACTION_ENCODED_COLUMNS = _suffixed_columns(
    (*CATEGORICAL_FEATURES, *INTERACTION_PAIRS), "te"
)
_FREQUENCY_COLUMNS = _suffixed_columns(CATEGORICAL_FEATURES, "freq")
NUMERIC_FEATURES = ("commodity_code", *CALENDAR_FEATURES)

CATEGORY_ID_FEATURE_SET = FeatureSet(
    "category_ids",
    encodings.learn_ids,
    _ID_COLUMNS,
    (*_ID_COLUMNS.values(), *NUMERIC_FEATURES),
)
TARGET_FEATURE_SET = FeatureSet(
    "mean_prices",
    encodings.learn_mean_prices,
    _TARGET_ENCODED_COLUMNS,
    (*_TARGET_ENCODED_COLUMNS.values(), *NUMERIC_FEATURES),
)
INTERACTION_FEATURE_SET = FeatureSet(
    "pair_mean_prices",
    encodings.learn_mean_prices,
    _INTERACTION_ENCODED_COLUMNS,
    (*_INTERACTION_ENCODED_COLUMNS.values(), *NUMERIC_FEATURES, *CYCLIC_FEATURES),
)
FREQUENCY_FEATURE_SET = FeatureSet(
    "frequencies",
    encodings.learn_frequencies,
    _FREQUENCY_COLUMNS | {"commodity_code": "commodity_code_freq"},
    (
        *_FREQUENCY_COLUMNS.values(),
        *CALENDAR_FEATURES,
        *CYCLIC_FEATURES,
        "commodity_code_freq",
    ),
)

FEATURE_SETS = {
    feature_set.name: feature_set
    for feature_set in (
        CATEGORY_ID_FEATURE_SET,
        TARGET_FEATURE_SET,
        INTERACTION_FEATURE_SET,
        FREQUENCY_FEATURE_SET,
    )
}
