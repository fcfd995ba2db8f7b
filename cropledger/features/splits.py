"""Train, validation and test splits by year, so models are always evaluated out of time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.functions.accuracy import percent
from cropledger.operators.sampling import SEED, sample_per_group

SPLITS = ("train", "validation", "test")
LAST_TRAINING_YEAR = 2024

# Rows per split in the fixed-size samples.
SAMPLE_SIZES = {"train": 1_000_000, "validation": 300_000, "test": 100_000}

# Sampling fraction and maximum row count per split in the fractional samples.
SAMPLE_FRACTIONS = {"train": 0.15, "validation": 0.15, "test": 0.25}
SAMPLE_CAPS = {"train": 1_500_000, "validation": 400_000, "test": 150_000}


def up_to_year(year: int) -> Column:
    """Match records dated in or before ``year``, in a form that allows Parquet filter pushdown."""
    return F.col("arrival_date") <= F.lit(f"{year:04d}-12-31").cast("date")


def split_name(last_training_year: int = LAST_TRAINING_YEAR) -> Column:
    """Return 'train' up to the given year, 'validation' the next, then 'test'; null if undated."""
    return (
        F.when(up_to_year(last_training_year), "train")
        .when(up_to_year(last_training_year + 1), "validation")
        .when(F.col("arrival_date").isNotNull(), "test")
    )


def in_split(*names: str) -> Column:
    """Check whether the ``split`` column is one of ``names``."""
    return F.col("split").isin(*names)


def labelled_rows(
    df: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Filter to records with a non-null date and modal price, and add the ``split`` column."""
    valid_df = df.filter(
        F.col("arrival_date").isNotNull() & F.col("modal_price").isNotNull()
    )
    return valid_df.withColumn("split", split_name(last_training_year))


def modelling_rows(
    df: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
    one_test_year: bool = False,
) -> DataFrame:
    """Return ``labelled_rows`` with a positive price, optionally only up to the first test year."""
    valid_df = labelled_rows(df, last_training_year).filter(F.col("modal_price") > 0)
    return (
        valid_df.filter(up_to_year(last_training_year + 2))
        if one_test_year
        else valid_df
    )


def training_rows(
    df: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return the records from the training years that have a positive modal price."""
    return df.filter(up_to_year(last_training_year) & (F.col("modal_price") > 0))


def split_sizes(
    df: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return each split's row count and percentage. Rows with no date or price are 'invalid'."""
    split = F.when(F.col("modal_price").isNotNull(), split_name(last_training_year))
    valid_count = F.count(split)

    def build_summary_row(name: str, row_count: Column, percentage: Column) -> Column:
        return F.struct(
            F.lit(name).alias("split"),
            row_count.alias("records"),
            percentage.alias("share_percent"),
        )

    sizes = {name: F.count_if(split == name) for name in SPLITS}
    summary_rows = [
        build_summary_row(
            "invalid", F.count("*") - valid_count, F.lit(None).cast("double")
        )
    ]
    summary_rows += [
        build_summary_row(name, size, percent(size, valid_count))
        for name, size in sizes.items()
    ]
    return df.agg(F.array(*summary_rows).alias("lines")).select(F.inline("lines"))


def sample_splits(
    rows: DataFrame,
    caps: Mapping[str, int],
    fractions: Mapping[str, float] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample each split by its fraction (all rows by default), limited to its row cap."""

    def lookup_by_split(values: Mapping[str, float]) -> Column:
        return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
            F.col("split")
        ]

    def get_sample_size(row_count: Column) -> Column:
        uncapped_size = (
            F.round(row_count * lookup_by_split(fractions)).cast("bigint")
            if fractions
            else row_count
        )
        return F.least(uncapped_size, lookup_by_split(caps))

    return sample_per_group(rows, "split", "record_id", get_sample_size, seed)
