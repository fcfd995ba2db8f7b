"""Bayesian language identification that combines text with source metadata.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | host)

The host prior is smoothed hierarchically: corpus, public suffix, registered domain, host. At each
level, the texts of the other rows in the group cast soft votes (leave-one-out), and the parent
level's prior adds a fixed number of pseudo-counts. The reliability of declared languages is also
estimated from the corpus, per language.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.functions.literals import constant_array
from cropledger.llm.batches import with_computed_columns
from cropledger.llm.language_model import UNDETERMINED, LanguageModel, language_code
from cropledger.llm.markup import parse_page
from cropledger.llm.urls import (
    extract_registered_domain,
    extract_host,
    extract_public_suffix,
)
from cropledger.operators.columns import with_columns_evaluated_once
from cropledger.operators.lookup import LookupTable, estimate_row_bytes
from cropledger.sources.scratch import materialize, materialize_with_metrics

# Pseudo-counts given to the parent level's prior at each level, from coarsest to finest.
SMOOTHING = {"suffix": 50.0, "domain": 10.0, "host": 5.0}

# Country-code TLDs with one dominant language, and the weight it gets in their initial prior.
TLDS_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
TLD_PRIOR_WEIGHT = 0.7

# Prior for declared languages: pseudo-counts per language, and the fraction assumed correct.
DECLARATIONS_ASSUMED = 20.0
ASSUMED_TRUTHFULNESS = 0.9

EVIDENCE_COLUMNS = ("log_likelihoods", "declared_lang", "host")


def with_page_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``EVIDENCE_COLUMNS`` from ``url`` and ``html``, scoring the main text."""

    def score_batch(batch: pa.Array) -> dict:
        parsed = [parse_page(html) for html in batch.to_pylist()]
        texts = pa.array(["\n".join(page.main_lines()) for page in parsed], pa.string())
        declared = [page.language for page in parsed]
        return {
            "log_likelihoods": model.log_likelihoods(texts),
            "declared_lang": declared,
        }

    schema = "log_likelihoods array<double>, declared_lang string"
    return with_computed_columns(pages, "html", score_batch, schema).withColumns(
        {"declared_lang": language_code("declared_lang"), "host": extract_host("url")}
    )


def with_text_evidence(
    docs: DataFrame, model: LanguageModel, host: Column
) -> DataFrame:
    """Add or replace ``EVIDENCE_COLUMNS`` from ``text`` and ``host``; ``declared_lang`` is null."""

    def score_batch(texts: pa.Array) -> dict:
        return {"log_likelihoods": model.log_likelihoods(texts)}

    return with_computed_columns(
        docs, "text", score_batch, "log_likelihoods array<double>"
    ).withColumns({"declared_lang": F.lit(None).cast("string"), "host": host})


def identify_languages(evidence: DataFrame, languages: list[str]) -> DataFrame:
    """Add or replace ``lang``, its ``confidence``, and the text-only prediction ``text_lang``.

    The input is materialized once, so drop large columns first. Evidence that is null or names a
    language outside ``languages`` is ignored, so a text without letters is classified from its
    source metadata alone. A row with no evidence gets ``und`` with confidence 0. Ties resolve to
    the language listed first, and duplicate rows each cast a vote.
    """
    input_row = F.struct("*").alias("given")
    df = evidence.drop("lang", "confidence", "text_lang").select(
        input_row, *EVIDENCE_COLUMNS
    )
    df = df.withColumn("likelihood", F.transform("log_likelihoods", lambda x: F.exp(x)))
    is_supported = F.col("declared_lang").isin(languages)
    df = materialize(
        _normalize_weights(df, "likelihood").select(
            "given",
            F.col("likelihood").alias("vote"),
            F.when(is_supported, F.col("declared_lang")).alias("declared"),
            "host",
            extract_registered_domain("host").alias("domain"),
            extract_public_suffix("host").alias("suffix"),
        )
    )
    # Safe to collect: at most one row per language, plus one for rows with no declared language.
    votes_by_declared = dict(_aggregate_votes(df, "declared", len(languages)).collect())
    scored = _with_prior(df, languages, votes_by_declared)
    product = _multiply_weights(
        _multiply_weights(F.col("prior"), F.col("vote")),
        _declared_lang_likelihoods(languages, votes_by_declared),
    )
    scored = _normalize_weights(scored.withColumn("posterior", product), "posterior")
    has_evidence = F.isnotnull("vote") | F.isnotnull("declared") | F.isnotnull("host")
    posterior = F.when(has_evidence, F.col("posterior"))
    output_cols = {
        "lang": _most_likely_language(posterior, languages),
        "confidence": F.coalesce(F.array_max(posterior), F.lit(0.0)),
        "text_lang": _most_likely_language(F.col("vote"), languages),
    }
    return scored.withColumns(output_cols).select("given.*", *output_cols)


def _with_prior(
    df: DataFrame, languages: list[str], votes_by_declared: dict
) -> DataFrame:
    corpus_votes = [
        1 + sum(votes[i] for votes in votes_by_declared.values())
        for i in range(len(languages))
    ]
    corpus_prior = [votes / sum(corpus_votes) for votes in corpus_votes]
    result = df.withColumn("prior", _apply_tld_hint(corpus_prior, languages))
    zero_votes = F.array_repeat(F.lit(0.0), len(languages))
    for level, pseudo_count in SMOOTHING.items():
        groups = _aggregate_votes(df.dropna(subset=level), level, len(languages))
        size_bytes = F.sum(estimate_row_bytes(groups) + 8 * len(languages))
        groups, metrics = materialize_with_metrics(groups, size=size_bytes)
        result = LookupTable.measured(groups, metrics["size"] or 0).join(
            result, [level], "left", identity=["given"], key_source=df
        )
        votes, row_vote = (F.coalesce(name, zero_votes) for name in ("votes", "vote"))
        other_votes = F.zip_with(
            votes, row_vote, lambda total, own: F.greatest(total - own, F.lit(0.0))
        )
        smoothed = F.zip_with(
            other_votes, "prior", lambda count, prior: count + pseudo_count * prior
        )
        result = _normalize_weights(
            result.withColumn("prior", smoothed).drop("votes"), "prior"
        )
    return result


def _apply_tld_hint(prior: list[float], languages: list[str]) -> Column:
    tld = F.substring_index("suffix", ".", -1)
    adjusted_prior = constant_array(prior, "double")
    for language in filter(TLDS_BY_LANGUAGE.__contains__, languages):
        mixture = [
            (1 - TLD_PRIOR_WEIGHT) * probability + TLD_PRIOR_WEIGHT * (name == language)
            for name, probability in zip(languages, prior)
        ]
        matches_tld = tld.isin(TLDS_BY_LANGUAGE[language].split())
        adjusted_prior = F.when(
            matches_tld, constant_array(mixture, "double")
        ).otherwise(adjusted_prior)
    return adjusted_prior


def _declared_lang_likelihoods(languages: list[str], votes_by_declared: dict) -> Column:
    """Return P(declared | language) for each language, given the row's declared language."""
    n_languages = len(languages)
    error_rate = (1 - ASSUMED_TRUTHFULNESS) / max(1, n_languages - 1)
    confusion_matrix = [
        [
            votes
            + DECLARATIONS_ASSUMED
            * (ASSUMED_TRUTHFULNESS if actual == declared else error_rate)
            for actual, votes in zip(
                languages, votes_by_declared.get(declared, [0.0] * n_languages)
            )
        ]
        for declared in languages
    ]
    totals = [sum(column) for column in zip(*confusion_matrix)]
    likelihoods = (
        count / total for row in confusion_matrix for count, total in zip(row, totals)
    )
    row_index = F.array_position(F.lit(languages), F.col("declared")).cast("int") - 1
    return F.slice(
        constant_array(likelihoods, "double"), row_index * n_languages + 1, n_languages
    )


def _aggregate_votes(df: DataFrame, key: str, n_languages: int) -> DataFrame:
    sums = (F.sum(F.col("vote")[i]) for i in range(n_languages))
    return df.dropna(subset="vote").groupBy(key).agg(F.array(*sums).alias("votes"))


def _normalize_weights(df: DataFrame, col_name: str) -> DataFrame:
    total = F.aggregate(col_name, F.lit(0.0), lambda acc, x: acc + x)
    with_total = with_columns_evaluated_once(df, {"total": total})
    return with_total.withColumn(
        col_name, F.transform(col_name, lambda x: x / F.col("total"))
    ).drop("total")


def _multiply_weights(weights: Column, factors: Column) -> Column:
    return F.coalesce(
        F.zip_with(weights, factors, lambda weight, factor: weight * factor), weights
    )


def _most_likely_language(weights: Column, languages: list[str]) -> Column:
    position = F.array_position(weights, F.array_max(weights)).cast("int")
    return F.coalesce(F.get(F.lit(languages), position - 1), F.lit(UNDETERMINED))
