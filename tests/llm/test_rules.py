"""Tests for the quality rules against reference SQL and hand-computed results."""

import pytest

from cropledger.errors import InputError
from cropledger.llm import jobs, rules, sql
from cropledger.sources.store import Store
from tests.llm.support import documents, generate_text
from tests.support import assert_matches_sql

CLEAN_TEXT = generate_text(60, 0)

# Synthetic texts that each fail one rule of the standard policy.
FAILING_TEXTS = {
    "too_few_words": generate_text(19, 0),
    "repeated_phrases": f"{CLEAN_TEXT} {generate_text(11, 0)}",
    "many_symbols": f"{CLEAN_TEXT} a#*$%&|<",
    "repeated_lines": "\n".join(
        f"{generate_text(12, n)}\nagain\nagain" for n in range(5)
    ),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "few_letters": f"{CLEAN_TEXT} {' '.join(map(str, range(100, 141)))}",
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "garbled": CLEAN_TEXT + "�\0" * 2,
}


def test_quality_counts_match_sql(spark, corpus_dir, corpus_duck, out_dir):
    quality_df = jobs.apply_quality_rules(spark, corpus_dir, out_dir)
    assert_matches_sql(
        quality_df.select(quality_df.columns[:7]), corpus_duck, sql.BASE_QUALITY_COUNTS
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
    assert Store(spark, out_dir).read("rule_ablations").count() == 3 * len(rules.RULES)


def test_each_rule_sets_distinct_bit_and_reason(spark):
    texts = [*FAILING_TEXTS.values(), CLEAN_TEXT, generate_text(20, 0), None, ""]
    docs_df = documents(
        spark, [*enumerate(texts), (11, "")], "n_words failed_bits kept policy"
    )
    results = (
        rules.apply_quality_policy(rules.with_quality_metrics(docs_df))
        .sort("doc_id")
        .collect()
    )
    expected = [*([name] for name in FAILING_TEXTS), [], [], *[["too_few_words"]] * 3]
    assert [row.reasons for row in results] == expected
    assert [row.kept for row in results] == [not reasons for reasons in expected]
    assert [row.failed_bits % 256 for row in results[:9]] == [
        1,
        2,
        4,
        8,
        16,
        32,
        64,
        128,
        0,
    ]
    assert [results[-1][name] for name in rules.MEASURES] == [0] * len(rules.MEASURES)


def test_ablations_require_only_bitmask_and_word_count(spark):
    failures = [(), ("short",), ("garbled",), ("garbled",), ("garbled", "few_letters")]
    rows = [(rules.mask_of(*names), 10) for names in failures]
    quality_df = spark.createDataFrame(rows, ["failed_bits", "n_words"])
    ablations = {
        row.rule: row[2:]
        for row in rules.rule_ablations(quality_df, [rules.STANDARD_POLICY]).collect()
    }
    assert ablations["garbled"] == (True, 3, 30, 2, 20, 4, 40)
    assert ablations["few_letters"] == (True, 1, 10, 2, 20, 2, 20)
    assert ablations["short"] == (False, 1, 10, 2, 20, 1, 10)
    kept_counts = [
        rules.apply_quality_policy(quality_df, policy).filter("kept").count()
        for policy in rules.POLICIES
    ]
    assert kept_counts == [5, 2, 1]


def test_standard_policy_agrees_with_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labeled_pdf = (
        jobs.apply_quality_rules(spark, medium_dir).join(labels_df, "doc_id").toPandas()
    )
    assert labeled_pdf[labeled_pdf.quality == 0].kept.mean() < 0.05
    assert (
        labeled_pdf[(labeled_pdf.quality == 1) & ~labeled_pdf.base_failed].kept.mean()
        > 0.99
    )


def test_rejects_unknown_rules_and_policies():
    for lookup_fn in (rules.mask_of, rules.policy_named):
        with pytest.raises(InputError, match="unknown"):
            lookup_fn("nonsense")
