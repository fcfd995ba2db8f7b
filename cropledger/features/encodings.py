"""Categorical encodings: ordinal id, frequency and smoothed target (mean price) encoding.

All maps of an encoding are fitted in one pass and stored in one long-format table, with a row
per ``feature`` and ``category``. Interaction features also populate ``second_category``, which
avoids the key collisions that string concatenation could cause.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.features.splits import in_split
from cropledger.functions.accuracy import percent
from cropledger.functions.dates import season
from cropledger.operators.columns import alias_columns
from cropledger.operators.lookup import LookupTable, estimate_row_bytes
from cropledger.operators.ordering import with_row_number
from cropledger.schemas import NAME_COLUMNS, RECORD_ID
from cropledger.sources.scratch import materialize, materialize_with_metrics
from cropledger.sources.store import Store

CATEGORICAL_FEATURES = (*NAME_COLUMNS, "season")
INTERACTION_PAIRS = {
    "commodity_market": ("commodity", "market"),
    "commodity_state": ("commodity", "state"),
    "commodity_season": ("commodity", "season"),
    "market_season": ("market", "season"),
    "commodity_month": ("commodity", "month"),
}

# Placeholder category for nulls in the id and target encodings.
UNKNOWN = "Unknown"

# Weight of the prior, in records, when shrinking a category's mean price towards the global mean.
SMOOTHING = 20


@dataclass(frozen=True)
class EncodingMaps:
    """Category-to-value lookup maps, with fallbacks for unseen and null categories.

    ``table`` should be materialized, as it is read once per feature. ``value`` names its encoded
    value column, unseen categories get ``default``, and nulls are looked up as ``null_as``.
    """

    table: DataFrame
    value: str
    default: float | None
    null_as: str | None

    def encode(
        self,
        df: DataFrame,
        output_cols: Mapping[str, str],
        identity: Sequence[str] = RECORD_ID,
    ) -> DataFrame:
        """Encode each feature in ``output_cols`` into the column it maps to.

        The maps share one broadcast threshold, allocated smallest first, so a large map such as
        commodity by market does not prevent the others from being broadcast.
        """
        sizes = {feature: self._bytes.get(feature, 0) for feature in output_cols}
        smallest_first = sorted(sizes, key=sizes.get)
        cumulative_bytes = dict(
            zip(smallest_first, accumulate(map(sizes.get, smallest_first)))
        )
        encoded_df = df
        for feature, column in output_cols.items():
            join_keys = _category_keys(feature, self.null_as)
            map_df = self.table.filter(F.col("feature") == feature)
            lookup = LookupTable.measured(
                map_df.select(*join_keys, F.col(self.value).alias(column)),
                cumulative_bytes[feature],
            )
            # Use the map's category counts, if any, to detect hot keys without scanning the input.
            skew_options = {"key_source": map_df, "key_weight": "records"}
            if "records" not in map_df.columns:
                skew_options = {"key_source": df.withColumns(join_keys)}
            keyed_df = encoded_df.withColumns(join_keys)
            joined_df = lookup.join(
                keyed_df, list(join_keys), "left", identity=identity, **skew_options
            )
            encoded_df = joined_df.drop(*join_keys)
        default = F.lit(self.default)
        return encoded_df.withColumns(
            {name: F.coalesce(name, default) for name in output_cols.values()}
        )

    def save(self, store: Store, name: str) -> EncodingMaps:
        """Write the maps and their defaults, and return them reloaded from the store."""
        with store.commit():
            store.replace(name, self.table)
            store.note(
                name,
                {"value": self.value, "default": self.default, "null_as": self.null_as},
            )
        return self.load(store, name)

    @classmethod
    def load(cls, store: Store, name: str) -> EncodingMaps:
        """Load the maps written by ``save``."""
        return cls(store.read(name), **store.notes[name])

    def category_counts(self) -> dict[str, int]:
        """Return the number of categories per feature."""
        return {row.feature: row.categories for row in self._sizes}

    @property
    def _bytes(self) -> dict[str, int]:
        return {row.feature: row.size for row in self._sizes}

    @cached_property
    def _sizes(self) -> list:
        aggregates = {
            "categories": F.count("*"),
            "size": F.sum(estimate_row_bytes(self.table)),
        }
        return self.table.groupBy("feature").agg(*alias_columns(aggregates)).collect()


def learn_ids(
    training: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> EncodingMaps:
    """Fit zero-based ids per feature in order of first appearance. Unseen categories get -1."""
    categories_df = _aggregate_by_category(
        training, features, UNKNOWN, first_record_id=F.min("record_id")
    )
    numbered_df = with_row_number(
        categories_df, ["feature"], ["first_record_id"], "number"
    )
    ids_df = numbered_df.select(
        "feature", "category", (F.col("number") - 1).cast("int").alias("category_id")
    )
    return EncodingMaps(materialize(ids_df), "category_id", default=-1, null_as=UNKNOWN)


def learn_frequencies(
    training: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> EncodingMaps:
    """Fit each category's relative frequency in the training set. Null and unseen values get 0."""
    counts_df, global_stats = materialize_with_metrics(
        _aggregate_by_category(training, features, None, records=F.count("*")),
        records=_sum_over_feature(features[0], "records"),
    )
    frequency = F.col("records") / F.lit(global_stats["records"]).cast("double")
    frequencies_df = counts_df.dropna(subset="category").select(
        "feature", "category", "records", frequency.alias("frequency")
    )
    return EncodingMaps(frequencies_df, "frequency", default=0.0, null_as=None)


def learn_mean_prices(
    training: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    smoothing: float = SMOOTHING,
) -> EncodingMaps:
    """Fit a smoothed target encoding of modal price. Unseen categories get the training mean."""
    sums_df, global_stats = materialize_with_metrics(
        _aggregate_by_category(
            training,
            features,
            UNKNOWN,
            records=F.count("*"),
            total=F.sum("modal_price"),
        ),
        mean=_sum_over_feature(features[0], "total")
        / _sum_over_feature(features[0], "records"),
    )
    prior = F.lit(global_stats["mean"]).cast("double") * smoothing
    smoothed_mean = (F.col("total") + prior) / (F.col("records") + smoothing)
    means_df = sums_df.withColumn("encoded", smoothed_mean).drop("total")
    return EncodingMaps(
        means_df, "encoded", default=global_stats["mean"], null_as=UNKNOWN
    )


def commodity_codes(df: DataFrame, order: Column | str = "record_id") -> DataFrame:
    """Return each commodity's first code by ``order``, distinct code count and first occurrence."""
    code = F.col("commodity_code")
    first_seen = F.col("first_seen")
    return (
        df.filter(F.col("commodity").isNotNull())
        .groupBy("commodity", code)
        .agg(F.min(order).alias("first_seen"))
        .groupBy("commodity")
        .agg(
            F.min_by(code, F.when(code.isNotNull(), first_seen)).alias(
                "commodity_code"
            ),
            F.count(code).cast("int").alias("code_count"),
            (F.count(code) > 1).alias("has_conflict"),
            F.min(first_seen).alias("first_seen"),
        )
    )


def unseen_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count categories unseen in training, and their rows, per holdout split and feature."""
    counts_df = _aggregate_by_category(
        df,
        features,
        UNKNOWN,
        unseen=F.count_if(in_split("train")) == 0,
        validation=F.count_if(in_split("validation")),
        test=F.count_if(in_split("test")),
    )
    unseen_records = F.sum(F.when(F.col("unseen"), F.col("rows")).otherwise(0))
    return (
        counts_df.unpivot(
            ["feature", "unseen"], ["validation", "test"], "split", "rows"
        )
        .filter(F.col("rows") > 0)
        .groupBy("split", "feature")
        .agg(
            F.sum("rows").alias("records"),
            unseen_records.alias("unseen_records"),
            F.count_if("unseen").alias("unseen_categories"),
            percent(unseen_records, F.sum("rows")).alias("unseen_percent"),
        )
    )


def _category_keys(feature: str, null_as: str | None) -> dict[str, Column]:
    """Return the feature's join keys: ``category``, plus ``second_category`` for interactions."""
    date_extractors = {"season": season, "month": F.month}

    def to_key(name: str) -> Column:
        value = (
            date_extractors[name]("arrival_date")
            if name in date_extractors
            else F.col(name)
        )
        return F.coalesce(value.cast("string"), F.lit(null_as))

    return dict(
        zip(
            ("category", "second_category"),
            map(to_key, INTERACTION_PAIRS.get(feature, (feature,))),
        )
    )


def _aggregate_by_category(
    df: DataFrame, features: Sequence[str], null_as: str | None, **aggregates: Column
) -> DataFrame:
    """Aggregate by category for all features in a single pass."""
    feature_keys = (
        {"feature": F.lit(feature), "second_category": F.lit("")}
        | _category_keys(feature, null_as)
        for feature in features
    )
    exploded_df = df.select(
        "*",
        F.inline(F.array(*(F.struct(*alias_columns(keys)) for keys in feature_keys))),
    )
    return exploded_df.groupBy("feature", "category", "second_category").agg(
        *alias_columns(aggregates)
    )


def _sum_over_feature(feature: str, column: str) -> Column:
    """Sum over one feature for a grand total, as each row is in exactly one of its categories."""
    return F.sum(F.when(F.col("feature") == feature, F.col(column)))
