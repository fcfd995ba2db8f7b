"""Tests comparing the generic operators with brute-force results on skewed data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cropledger.operators import quantiles
from cropledger.operators.keyed import first_per_key, join_null_safe, last_per_key
from cropledger.operators.lookup import LookupTable
from cropledger.operators.ordering import (
    with_preceding_max,
    with_row_number,
    with_preceding_sum,
)
from cropledger.operators.parallel import run_concurrently
from cropledger.operators.sampling import sample_per_group
from tests.support import assert_same_rows, collect_rows

SKEWED_KEYS = ["hot"] * 6 + ["a", "b", "c", None]


def make_partitioned_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns)).repartition(5)


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_are_consecutive_across_partitions(spark, keys):
    rng = random.Random(1)
    ids = rng.sample(range(10**12), 2000)
    groups = rng.choices(SKEWED_KEYS, k=2000)
    counts, expected = Counter(), []
    for id_, key in sorted(zip(ids, groups), reverse=True):
        counts[key if keys else None] += 1
        expected.append((id_, key, counts[key if keys else None]))
    numbered_df = with_row_number(
        make_partitioned_df(spark, id=ids, key=groups), keys, [F.desc("id")], "number"
    )
    assert_same_rows(collect_rows(numbered_df), expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_number_handles_empty_input(spark, keys):
    assert (
        with_row_number(
            spark.range(0).withColumn("key", F.col("id")), keys, ["id"], "n"
        ).count()
        == 0
    )


def test_row_numbers_are_correct_after_task_retry(spark):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise RuntimeError("this task is lost on purpose")

    flaky_df = spark.range(1000, numPartitions=4).mapInArrow(fail_once, "id bigint")
    assert sorted(collect_rows(with_row_number(flaky_df, [], ["id"], "n"))) == [
        (i, i + 1) for i in range(1000)
    ]


@pytest.mark.parametrize("block", [None, 7])
def test_running_aggregates_include_only_preceding_steps(spark, block):
    rng = random.Random(2)
    rows = [
        (rng.choice(SKEWED_KEYS), rng.randrange(80), rng.choice([None, -2, 1, 5]))
        for _ in range(150)
    ]
    events_df = make_partitioned_df(
        spark, **dict(zip(("key", "step", "value"), map(list, zip(*rows))))
    )
    result_df = with_preceding_sum(events_df, ["key"], F.col("value"), "total", block)
    result_df = with_preceding_max(
        result_df, ["key"], F.col("value"), "greatest", block
    )

    def get_preceding_values(key, step):
        return [v for k, s, v in rows if k == key and s < step and v is not None]

    expected = [
        (
            *row,
            sum(get_preceding_values(*row[:2])),
            max(get_preceding_values(*row[:2]), default=None),
        )
        for row in rows
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("sort_limit", [0, quantiles.DIRECT_SORT_LIMIT])
def test_quantiles_are_exact(spark, monkeypatch, sort_limit):
    monkeypatch.setattr(quantiles, "DIRECT_SORT_LIMIT", sort_limit)
    rng = np.random.default_rng(3)
    groups = {
        "wide": np.r_[
            rng.lognormal(0, 30, 900) * rng.choice([-1, 1], 900), 0.0, -0.0, 5e-324
        ],
        "narrow": 2500 + np.spacing(2500.0) * rng.integers(0, 10**7, 3000),
        "ties": rng.integers(0, 4, 500).astype(float),
        "single": np.array([7.0]),
        None: np.array([1.0, 2.0]),
    }
    keys = [key for key, values in groups.items() for _ in values] + ["only_null"]
    df = make_partitioned_df(
        spark, key=keys, price=[*np.concatenate(list(groups.values())), None]
    )
    probabilities = {"low": 0, "rare": 0.001, "third": 1 / 3, "median": 0.5, "high": 1}
    actual = collect_rows(
        quantiles.Distribution(df, ["key"], "price").quantiles(probabilities)
    )
    assert {row[0] for row in actual} == set(groups)
    for key, count, mean, *values in actual:
        assert (count, mean) == (len(groups[key]), pytest.approx(groups[key].mean()))
        np.testing.assert_allclose(
            values, np.quantile(groups[key], list(probabilities.values())), rtol=1e-15
        )


def test_sample_has_exact_size_and_is_independent_of_row_order(spark):
    df = spark.range(30_000).withColumn(
        "group", F.when(F.col("id") < 40, "small").otherwise("large")
    )

    def collect_sample(source_df, seed=42):
        return set(
            collect_rows(
                sample_per_group(source_df, "group", "id", lambda _: F.lit(3000), seed)
            )
        )

    sampled_rows = collect_sample(df)
    assert Counter(group for _, group in sampled_rows) == {"small": 40, "large": 3000}
    assert sampled_rows == collect_sample(
        df.repartition(7).sortWithinPartitions(F.desc("id"))
    )
    assert sampled_rows != collect_sample(df, seed=1)
    decile_counts = Counter(
        id_ // 3000 for id_, group in sampled_rows if group == "large"
    )
    assert all(abs(decile_counts[decile] - 300) < 4 * 300**0.5 for decile in range(10))


def test_first_and_last_per_key(spark):
    rows = [(key, order, str(order)) for order, key in enumerate(SKEWED_KEYS * 3)]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    df = make_partitioned_df(
        spark, **dict(zip(("key", "order", "payload"), map(list, zip(*rows))))
    )
    assert_same_rows(
        collect_rows(first_per_key(df, ["key"], ["order"])),
        (g[0] for g in groups.values()),
    )
    assert_same_rows(
        collect_rows(last_per_key(df, ["key"], ["order"])),
        (g[-1] for g in groups.values()),
    )


def test_null_safe_full_join_matches_null_keys(spark):
    left_df = make_partitioned_df(spark, key=[None, "a"], x=[1, 2])
    right_df = make_partitioned_df(spark, key=[None, "b"], y=[3, 4])
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert_same_rows(
        collect_rows(joined_df), [(None, 1, 3), ("a", 2, None), ("b", None, 4)]
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (1/3 hot key, 1/6 null keys) and a lookup covering most keys."""
    id_col = F.col("id")
    key_col = F.when(id_col % 3 == 0, 0).when(id_col % 6 != 1, id_col).alias("key")
    lookup_df = spark.range(5000).select(
        id_col.cast("int").alias("key"), (id_col * 2).alias("value")
    )
    return spark.range(6000).select("id", key_col), lookup_df


def test_small_lookup_uses_broadcast_join(skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    skewed_df, lookup_df = skewed
    plan = executed_plan(
        LookupTable.derived(lookup_df).join(skewed_df, ["key"], identity=["id"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("make_lookup", [LookupTable.derived, LookupTable.stored])
def test_large_lookup_spreads_hot_keys_across_partitions(skewed, make_lookup, how):
    skewed_df, lookup_df = skewed
    joined_df = make_lookup(lookup_df).join(skewed_df, ["key"], how, identity=["id"])
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed_df.join(lookup_df, "key", how))
    )
    assert "Broadcast" not in executed_plan(joined_df)
    partition_sizes = Counter(collect_rows(joined_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
