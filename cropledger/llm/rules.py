"""Rule-based quality filtering that scans texts once and then works on failure bitmasks.

The quality ledger stores each document's metrics and one bit per failed rule. A policy is a
versioned mask over those bits, so changing the policy or measuring a rule's impact never requires
rescanning the text.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.errors import InputError
from cropledger.llm.batches import with_computed_columns
from cropledger.llm.measures import MEASURES, measure_texts

# Failure condition per rule. A rule's position is its bit in stored ledgers, so append new rules.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "mostly_capitals": "100 * n_capitals > 40 * word_chars",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "garbled": "100 * n_garbled > word_chars",
    "short": "n_words < 50",
    "short_lines": "n_words < 5 * n_lines",
}


def mask_of(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    unknown_rules = sorted(set(rules) - set(RULES))
    if unknown_rules:
        raise InputError(f"unknown quality rules: {', '.join(unknown_rules)}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass. Never modify a version once used."""

    version: str
    rules: tuple[str, ...]

    def rejects(self) -> Column:
        """Return a predicate that is true when a ledger row fails any of the policy's rules."""
        return F.col("failed_bits").bitwiseAND(mask_of(*self.rules)) != 0


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "mostly_capitals",
        "few_letters",
        "odd_word_length",
        "garbled",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict-1", (*STANDARD_POLICY.rules, "short", "short_lines")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def policy_named(version: str) -> QualityPolicy:
    """Look up a policy in ``POLICIES`` by version."""
    policies_by_version = {policy.version: policy for policy in POLICIES}
    if version not in policies_by_version:
        raise InputError(
            f"unknown policy '{version}'; there are {', '.join(policies_by_version)}"
        )
    return policies_by_version[version]


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add or replace ``failed_bits`` and the following metrics, computed over the full ``text``.

    - ``n_words``, and ``word_chars``, the number of code points in those words;
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_garbled`` (control or
      replacement characters);
    - ``n_letter_words``, the words containing a letter;
    - ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line;
    - ``n_repeat_words``, the words covered by an 8-gram that occurs more than once in the text.

    Null text is treated as empty: all counts are 0 and it fails ``too_few_words``. Rows are
    processed independently, so duplicate rows are preserved.
    """
    schema = ", ".join(f"{name} bigint" for name in MEASURES)
    failure_bits = (
        F.expr(condition).cast("bigint") * mask_of(name)
        for name, condition in RULES.items()
    )
    metrics_df = with_computed_columns(
        docs.drop("failed_bits"), "text", measure_texts, schema
    )
    return metrics_df.withColumn("failed_bits", reduce(operator.add, failure_bits))


def apply_quality_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add or replace the ``kept`` flag, the ``policy`` version, and the rejection ``reasons``."""
    failed_rules = (
        F.when(QualityPolicy(name, (name,)).rejects(), F.lit(name))
        for name in policy.rules
    )
    reasons = F.array_compact(F.array(*failed_rules).cast("array<string>"))
    return ledger.withColumns(
        {"kept": ~policy.rejects(), "policy": F.lit(policy.version), "reasons": reasons}
    )


def rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count the documents and words kept per policy, both as is and with each rule toggled.

    Toggling disables a rule that is ``enforced`` and enables one that is not. The ledger is
    pre-aggregated to one row per distinct bitmask. An empty ledger returns no rows.
    """
    counts_by_bitmask = ledger.groupBy("failed_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("enforced"),
            F.lit(mask_of(*policy.rules)).alias("mask"),
            F.lit(mask_of(rule)).alias("bit"),
        )
        for policy in policies
        for rule in RULES
    ]
    predicates = {
        "failing": "failed_bits & bit != 0",
        "kept": "failed_bits & mask = 0",
        "kept_if_switched": "failed_bits & (mask ^ bit) = 0",
    }
    agg_exprs = [
        F.expr(f"sum(if({predicate}, {unit}, 0))").alias(f"{unit}_{name}")
        for name, predicate in predicates.items()
        for unit in ("docs", "words")
    ]
    exploded = counts_by_bitmask.select("*", F.inline(F.array(*ablations)))
    return exploded.groupBy("policy", "rule", "enforced").agg(*agg_exprs)
