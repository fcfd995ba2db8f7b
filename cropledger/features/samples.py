"""Fit and persist the category dictionary, and write id-encoded samples using it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from cropledger.features import splits
from cropledger.features.encodings import EncodingMaps
from cropledger.features.matrices import CATEGORY_ID_FEATURE_SET
from cropledger.operators.parallel import run_concurrently
from cropledger.sources.scratch import materialize
from cropledger.sources.store import Store


def fit_dictionary(records: DataFrame, last_training_year: int) -> EncodingMaps:
    """Fit category ids on all records from the training years, regardless of price."""
    return CATEGORY_ID_FEATURE_SET.learn(
        records.filter(splits.up_to_year(last_training_year))
    )


def save_dictionary(dictionary: EncodingMaps, store: Store) -> EncodingMaps:
    """Write the dictionary and report the number of categories per feature."""
    with store.commit():
        saved_maps = dictionary.save(store, CATEGORY_ID_FEATURE_SET.name)
        store.report("category_counts", saved_maps.category_counts())
    return saved_maps


def load_dictionary(store: Store) -> EncodingMaps:
    """Load the dictionary written by ``save_dictionary``."""
    return EncodingMaps.load(store, CATEGORY_ID_FEATURE_SET.name)


def save_samples(
    records: DataFrame,
    store: Store,
    last_training_year: int,
    seed: int,
    as_csv: bool = False,
) -> DataFrame:
    """Write a sample of each split, encoded with the stored dictionary, and return their union."""
    candidates_df = splits.labelled_rows(records, last_training_year)
    sampled_df = splits.sample_splits(candidates_df, splits.SAMPLE_SIZES, seed=seed)
    encoded_df = materialize(
        CATEGORY_ID_FEATURE_SET.matrix(sampled_df, load_dictionary(store))
    )
    tables = {
        f"{name}_sample": encoded_df.filter(splits.in_split(name))
        for name in splits.SPLITS
    }
    write = partial(store.replace, file_format="csv" if as_csv else "parquet")
    with store.commit():
        run_concurrently(
            store.spark, *(partial(write, *table) for table in tables.items())
        )
        store.report(
            "sample_sizes", {name: store.rows_written(name) for name in tables}
        )
    return encoded_df
