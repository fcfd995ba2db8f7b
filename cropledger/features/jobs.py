"""Jobs that derive features, fit encodings and draw samples.

Each job reads the archive, or a ``table`` derived from it upstream, such as model_ready_prices.
Encodings are fitted only on data up to and including ``last_training_year``.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.features import encodings, matrices, splits
from cropledger.features.encodings import CATEGORICAL_FEATURES, EncodingMaps
from cropledger.features.matrices import CATEGORY_ID_FEATURE_SET, FeatureSet
from cropledger.features.requests import RequestEncoder
from cropledger.features.samples import fit_dictionary, save_dictionary, save_samples
from cropledger.features.splits import LAST_TRAINING_YEAR
from cropledger.operators.sampling import SEED
from cropledger.schemas import NAME_COLUMNS
from cropledger.sources.store import Store
from cropledger.sources.tables import ARCHIVE_TABLE, read_price_records, read_table

log = logging.getLogger(__name__)

_CONFLICTS_NAMED_IN_WARNING = 20


def build_date_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = ARCHIVE_TABLE,
) -> DataFrame:
    """Add calendar and season features to records with a non-null date and write the result."""
    records = read_price_records(spark, data_dir, table)
    store = Store(spark, out_dir)
    with store.commit():
        written_df = store.replace(
            "featured_prices", matrices.with_date_features(records)
        )
        store.report_removed("featured_prices", records.count())
    return written_df


def time_split_report(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Report the train, validation and test split sizes, and log the selected features."""
    records = read_price_records(spark, data_dir, table)
    log.info(
        "selected features: %s",
        ", ".join((*CATEGORICAL_FEATURES, *matrices.NUMERIC_FEATURES)),
    )
    return splits.split_sizes(records, last_training_year)


def category_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Assign a dense integer id to each category in the training years and save the dictionary."""
    dictionary = fit_dictionary(
        read_price_records(spark, data_dir, table), last_training_year
    )
    return save_dictionary(dictionary, Store(spark, out_dir)).table


def encode_category_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Encode each record that has a date and a price as category ids and calendar features."""
    records = read_price_records(spark, data_dir, table)
    dictionary = fit_dictionary(records, last_training_year)
    return CATEGORY_ID_FEATURE_SET.matrix(
        splits.labelled_rows(records, last_training_year), dictionary
    )


def prepare_training_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
    seed: int = SEED,
) -> DataFrame:
    """Write fixed-size, id-encoded samples of the three splits and their category dictionary."""
    records = read_price_records(spark, data_dir, table)
    store = Store(spark, out_dir)
    with store.commit():
        save_dictionary(fit_dictionary(records, last_training_year), store)
        return save_samples(records, store, last_training_year, seed)


def sample_splits_by_fraction(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
    seed: int = SEED,
) -> DataFrame:
    """Sample a fixed fraction of the training years, validation year and first test year."""
    records = read_price_records(spark, data_dir, table)
    candidates_df = splits.modelling_rows(
        records, last_training_year, one_test_year=True
    ).select(
        "record_id",
        "split",
        *NAME_COLUMNS,
        "arrival_date",
        "commodity_code",
        "modal_price",
    )
    return splits.sample_splits(
        candidates_df, splits.SAMPLE_CAPS, splits.SAMPLE_FRACTIONS, seed
    )


def commodity_code_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = ARCHIVE_TABLE,
) -> DataFrame:
    """Save the commodity-to-code lookup for the prediction jobs and warn on conflicting codes."""
    codes_df = encodings.commodity_codes(read_price_records(spark, data_dir, table))
    codes_df = Store(spark, out_dir).replace("commodity_codes", codes_df)
    conflicts = (
        codes_df.filter("has_conflict")
        .orderBy("commodity")
        .take(_CONFLICTS_NAMED_IN_WARNING)
    )
    if conflicts:
        names = "; ".join(row.commodity for row in conflicts)
        log.warning(
            "commodities with several codes (has_conflict marks them all): %s", names
        )
    return codes_df.withColumnRenamed("first_seen", "first_record_id")


def frequency_encoding_maps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Fit and save frequency encodings for the name columns and season."""
    maps = encodings.learn_frequencies(
        _read_training_rows(spark, data_dir, table, last_training_year)
    )
    return maps.save(Store(spark, out_dir), matrices.FREQUENCY_FEATURE_SET.name).table


def amend_code_frequency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Add or replace the commodity code frequencies in the maps saved in ``out_dir``.

    The other maps are left unchanged. Without ``out_dir``, they are fitted and saved first.
    """
    name = matrices.FREQUENCY_FEATURE_SET.name
    training_df = _read_training_rows(spark, data_dir, table, last_training_year)
    store = Store(spark, out_dir)
    if out_dir is None:
        encodings.learn_frequencies(training_df).save(store, name)
    saved_maps = EncodingMaps.load(store, name)
    is_code = F.col("feature") == "commodity_code"
    codes_df = encodings.learn_frequencies(training_df, ["commodity_code"]).table
    updated_maps = replace(
        saved_maps, table=saved_maps.table.filter(~is_code).unionByName(codes_df)
    )
    stored_df = updated_maps.save(store, name).table.filter(is_code)
    return stored_df.select(
        F.col("category").cast("int").alias("commodity_code"), "frequency"
    )


def target_encoding_maps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Fit target encodings for categories and interactions, and save them with the global mean."""
    feature_set = matrices.INTERACTION_FEATURE_SET
    maps = feature_set.learn(
        _read_training_rows(spark, data_dir, table, last_training_year)
    )
    return maps.save(Store(spark, out_dir), feature_set.name).table


def target_encoded_features(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Build 14 features per record: seven target encodings, commodity code and calendar fields."""
    records = read_price_records(spark, data_dir, table)
    return _build_feature_matrix(
        matrices.TARGET_FEATURE_SET, records, last_training_year
    )


def interaction_features(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Build 23 features per record: the target-encoded set plus interactions and cyclic dates."""
    records = read_price_records(spark, data_dir, table)
    return _build_feature_matrix(
        matrices.INTERACTION_FEATURE_SET, records, last_training_year
    )


def frequency_features(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Build the serving model's 18 features per record from frequency encodings and dates."""
    records = read_price_records(spark, data_dir, table)
    return _build_feature_matrix(
        matrices.FREQUENCY_FEATURE_SET, records, last_training_year, one_test_year=True
    )


def prediction_request_features(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Build serving features for user-entered prediction requests, with a validation status."""
    records = read_price_records(spark, data_dir, table)
    frequencies = matrices.FREQUENCY_FEATURE_SET.learn(
        splits.training_rows(records, last_training_year)
    )
    requests_df = read_table(spark, data_dir, "prediction_requests").dropDuplicates(
        ["request_id"]
    )
    return RequestEncoder(frequencies, encodings.commodity_codes(records)).encode(
        requests_df
    )


def unseen_category_report(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ARCHIVE_TABLE,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Report how much of the validation and test data has categories unseen in training."""
    df = splits.modelling_rows(
        read_price_records(spark, data_dir, table), last_training_year
    )
    return encodings.unseen_categories(df, (*NAME_COLUMNS, "commodity_market"))


def _read_training_rows(
    spark: SparkSession, data_dir: str, table: str, last_training_year: int
) -> DataFrame:
    return splits.training_rows(
        read_price_records(spark, data_dir, table), last_training_year
    )


def _build_feature_matrix(
    feature_set: FeatureSet,
    records: DataFrame,
    last_training_year: int,
    one_test_year: bool = False,
) -> DataFrame:
    maps = feature_set.learn(splits.training_rows(records, last_training_year))
    return feature_set.matrix(
        splits.modelling_rows(records, last_training_year, one_test_year), maps
    )
