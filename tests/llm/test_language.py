"""Test language identification by held-out accuracy, and signal fusion by hand-computed cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropledger.llm import jobs, language, urls
from cropledger.llm.language_model import LanguageModel
from tests.llm.support import with_conflicting_columns
from tests.support import collect_rows

GERMAN = [0.0, -900.0]
FRENCH = [-900.0, 0.0]
TORN = [0.0, 0.0]


def run_language_identification(spark, rows: list[tuple]) -> list:
    schema = (
        "number int, log_likelihoods array<double>, declared_lang string, host string"
    )
    signals_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], schema
    )
    signals_df = with_conflicting_columns(signals_df, "lang vote prior given domain")
    return (
        language.identify_languages(signals_df, ["de", "fr"]).sort("number").collect()
    )


def test_text_model_is_accurate_on_held_out_documents(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    model = LanguageModel.fit(docs_df.filter("doc_id % 2 = 0"))
    held_out = docs_df.filter("doc_id % 2 = 1").toArrow()
    log_likelihoods = model.log_likelihoods(held_out["text"].combine_chunks())
    predictions = [model.languages[np.argmax(row)] for row in log_likelihoods]
    assert np.mean(np.equal(predictions, held_out["lang"].to_pylist())) > 0.97


def test_job_labels_every_document_and_page(spark, corpus_dir):
    result_pdf = jobs.identify_languages(spark, corpus_dir).toPandas()
    input_dfs = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "pages")
    )
    assert [result_pdf.doc_id.nunique(), result_pdf.page_id.nunique()] == [
        df.count() for df in input_dfs
    ]
    declared_pdf = result_pdf.dropna(subset="declared_lang")
    assert (declared_pdf.lang == declared_pdf.declared_lang).mean() > 0.95
    assert (
        set(result_pdf[result_pdf.page_id < 0].lang) == {"und"}
        and result_pdf.confidence.between(0, 1).all()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_metadata_determines_language_only_when_text_is_ambiguous(spark):
    cases = [
        ((TORN, None, "de.site.test"), "de"),
        ((None, None, "fr.site.test"), "fr"),
        ((TORN, None, "new.other.test"), "fr"),
        ((TORN, None, "unseen.fr"), "fr"),
        ((TORN, "xx", "unseen.at"), "de"),
        ((TORN, "fr", None), "fr"),
        ((GERMAN, "fr", "fr.site.test"), "de"),
        ((None, None, None), "und"),
    ]
    french_rows = [(FRENCH, "fr", host) for host in ("fr.site.test", "www.other.test")]
    rows = (
        [case for case, _ in cases]
        + [(GERMAN, "de", "de.site.test")] * 90
        + french_rows * 30
    )
    result = run_language_identification(spark, rows)
    assert [row.lang for row in result[: len(cases)]] == [
        expected for _, expected in cases
    ]
    assert (len(result), result[1].text_lang, result[7].confidence) == (
        len(rows),
        "und",
        0,
    )


def test_posterior_matches_manual_calculation(spark):
    first_row, _ = run_language_identification(
        spark, [([0.0, math.log(3)], None, "a.test"), (GERMAN, None, "a.test")]
    )
    german_prior = (1 + 0.25 + 1) / 4
    for strength in language.SMOOTHING.values():
        german_prior = (1 + strength * german_prior) / (1 + strength)
    french_posterior = 3 * (1 - german_prior) / (3 * (1 - german_prior) + german_prior)
    assert (first_row.lang, first_row.confidence) == (
        "fr",
        pytest.approx(french_posterior),
    )


def test_parses_url_components(spark):
    cases = {
        "HTTP://me@WWW.Shop.co.uk.:80/a?b#c": (
            "www.shop.co.uk",
            "shop.co.uk",
            "co.uk",
            "/a?b",
        ),
        "//example.fr": ("example.fr", "example.fr", "fr", ""),
        "http://10.0.0.1/x": ("10.0.0.1", "10.0.0.1", None, "/x"),
        "not an address": (None, None, None, ""),
    }
    host = urls.extract_host(F.col("url"))
    url_parts = (
        host,
        urls.extract_registered_domain(host),
        urls.extract_public_suffix(host),
        urls.extract_path("url"),
    )
    urls_df = spark.createDataFrame([(url,) for url in cases], ["url"])
    assert collect_rows(urls_df.select(*url_parts)) == list(cases.values())
