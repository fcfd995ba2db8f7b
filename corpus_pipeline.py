"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet and read back as the
next stage's ``docs``. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.llm.copies import drop_copies
from cropledger.llm.corpus import read_corpus_table
from cropledger.llm.near_copies import drop_near_duplicates
from cropledger.llm.packing import tokenize_and_chunk, pack_chunks
from cropledger.llm.repeats import remove_duplicate_substrings
from cropledger.llm.rules import STANDARD_POLICY, with_quality_metrics
from cropledger.llm.vocabulary import load_vocabulary
from cropledger.operators.parallel import repartition_if_needed
from cropledger.plans.stages import run_stages
from cropledger.session import get_session
from cropledger.sources.store import Store
from cropledger.sources.tables import get_table_version


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return (
        with_quality_metrics(_wrap_original_row(docs))
        .filter(~STANDARD_POLICY.rejects())
        .select("given.*")
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the longest."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of passages and drop documents that become empty as a result.

    If the ``n_chars`` column is present, it is recomputed for modified texts.
    """
    deduped_df = remove_duplicate_substrings(_wrap_original_row(docs))
    is_modified = F.size("spans") > 0
    updated_row = F.col("given").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    retained_df = deduped_df.filter(~is_modified | (F.col("kept_text") != ""))
    return retained_df.select(
        F.inline(F.array(F.when(is_modified, updated_row).otherwise(F.col("given"))))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and offset in a packed sequence."""
    packed_df = pack_chunks(tokenize_and_chunk(docs, load_vocabulary()))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("passage_dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage writes one table to ``out_dir``. An interrupted run resumes from there after the
    last completed stage, provided the input documents are unchanged.
    """
    store = Store(spark, out_dir)
    stage_names = [name for name, _ in STAGES]

    def run_stage(source: str | None, target: str) -> None:
        if source is None:
            docs = read_corpus_table(spark, sf_dir, "documents")
        else:
            docs = repartition_if_needed(store.read(source), "doc_id")
        store.replace(target, dict(STAGES)[target](spark, docs, sf_dir))

    stages = {
        name: partial(run_stage, source, name)
        for source, name in zip([None, *stage_names], stage_names)
    }
    run_stages(store, stages, get_table_version(spark, sf_dir, "documents"))
    return store.read(stage_names[-1])


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the original row in ``given`` to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("given"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder with the table documents")
    parser.add_argument(
        "--out", required=True, help="the folder for each stage's table"
    )
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data_dir, arguments.out)
