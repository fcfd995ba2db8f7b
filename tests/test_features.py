"""Tests for sampling, saved encoding maps and data leakage in the feature jobs."""

from collections import Counter
from datetime import date

import pytest

from cropledger.errors import MissingInputError
from cropledger.features import jobs, splits, sql
from cropledger.features.encodings import EncodingMaps
from cropledger.features.matrices import FEATURE_SETS
from cropledger.sources.store import Store
from tests.odd_rows import record
from tests.support import assert_same_rows, connect, collect_rows


def test_feature_sets_exclude_price_columns():
    assert [len(feature_set.columns) for feature_set in FEATURE_SETS.values()] == [
        14,
        14,
        23,
        18,
    ]
    assert not any(
        "price" in column
        for feature_set in FEATURE_SETS.values()
        for column in feature_set.columns
    )


def test_future_prices_do_not_leak_into_features(spark, deliver):
    input_dir = deliver(
        price_records=[
            record(100.0),
            record(300.0, market="Other"),
            record(day=date(2025, 1, 1)),
        ]
    )
    features_before = collect_rows(jobs.interaction_features(spark, input_dir))
    deliver(price_records=[record(9e6, date(2025, 1, 1))])
    assert set(features_before) < set(
        collect_rows(jobs.interaction_features(spark, input_dir))
    )


def test_encodings_use_defaults_without_training_rows(spark, deliver):
    input_dir = deliver(price_records=[record(day=date(2025, 1, 1))])
    assert jobs.target_encoded_features(spark, input_dir).first().market_te is None
    assert jobs.frequency_features(spark, input_dir).first().market_freq == 0
    assert jobs.encode_category_ids(spark, input_dir).first().market_id == -1


def test_split_years_are_configurable(spark, deliver):
    input_dir = deliver(
        price_records=[record(day=date(year, 12, 31)) for year in range(2021, 2026)]
    )
    report = collect_rows(
        jobs.time_split_report(spark, input_dir, last_training_year=2021)
    )
    assert report == [
        ("invalid", 0, None),
        ("train", 1, 20),
        ("validation", 1, 20),
        ("test", 3, 60),
    ]


def test_training_samples_are_subsets_of_encoded_rows(
    spark, data_dir, out_dir, duck, monkeypatch
):
    monkeypatch.setattr(
        splits, "SAMPLE_SIZES", {"train": 500, "validation": 100, "test": 10**6}
    )
    sampled_rows = collect_rows(jobs.prepare_training_samples(spark, data_dir, out_dir))
    encoded_rows = duck.sql(sql.ENCODE_CATEGORY_IDS).fetchall()
    expected_sizes = {
        "train": 500,
        "validation": 100,
        "test": sum(row[1] == "test" for row in encoded_rows),
    }
    assert (
        set(sampled_rows) <= set(encoded_rows)
        and Counter(row[1] for row in set(sampled_rows)) == expected_sizes
    )
    store = Store(spark, out_dir)
    assert {
        split: store.read(f"{split}_sample").count() for split in expected_sizes
    } == expected_sizes
    expected_categories = duck.sql(sql.CATEGORY_DICTIONARY).fetchall()
    assert_same_rows(collect_rows(store.read("category_ids")), expected_categories)
    assert store.notes["category_counts"] == Counter(
        row[0] for row in expected_categories
    )


def test_fractional_samples_are_proportional_and_capped(spark, medium_dir, monkeypatch):
    monkeypatch.setitem(splits.SAMPLE_CAPS, "validation", 50)
    sampled_rows = jobs.sample_splits_by_fraction(spark, medium_dir).collect()
    positive_price_query = (
        "SELECT year(arrival_date), commodity FROM price_records WHERE modal_price > 0"
    )
    candidates = (
        connect(medium_dir)
        .sql(f"{positive_price_query} AND arrival_date IS NOT NULL")
        .fetchall()
    )
    train_counts = Counter(commodity for year, commodity in candidates if year <= 2024)
    split_sizes = Counter(row.split for row in sampled_rows)
    assert split_sizes["validation"] == 50
    assert split_sizes["train"] == pytest.approx(0.15 * train_counts.total(), abs=0.5)
    assert split_sizes["test"] == pytest.approx(
        0.25 * sum(year == 2026 for year, _ in candidates), abs=0.5
    )
    sampled_counts = Counter(
        row.commodity for row in sampled_rows if row.split == "train"
    )
    for commodity, count in train_counts.items():
        assert sampled_counts[commodity] == pytest.approx(
            0.15 * count, abs=6 * (0.15 * count) ** 0.5 + 6
        )


def test_warns_when_commodity_has_multiple_codes(spark, deliver, caplog):
    jobs.commodity_code_map(
        spark, deliver(price_records=[record(), record(commodity_code=2)])
    )
    assert "several codes" in caplog.text and "Test Root" in caplog.text


def test_target_encoding_maps_save_global_mean_as_default(spark, deliver, out_dir):
    jobs.target_encoding_maps(
        spark, deliver(price_records=[record(100.0), record(300.0)]), out_dir
    )
    assert EncodingMaps.load(Store(spark, out_dir), "pair_mean_prices").default == 200


def test_amend_code_frequency_replaces_only_commodity_code_map(spark, deliver, out_dir):
    input_dir = deliver(price_records=[record()])
    with pytest.raises(MissingInputError):
        jobs.amend_code_frequency(spark, input_dir, out_dir)
    original_rows = collect_rows(
        jobs.frequency_encoding_maps(spark, input_dir, out_dir)
    )
    jobs.amend_code_frequency(spark, input_dir, out_dir)
    deliver(price_records=[record(market="Other", commodity_code=None)])
    jobs.amend_code_frequency(spark, input_dir, out_dir)
    amended_rows = collect_rows(Store(spark, out_dir).read("frequencies"))
    assert_same_rows(amended_rows, [*original_rows, ("commodity_code", "9001", 1, 0.5)])
