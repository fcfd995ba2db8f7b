"""Tests for each pipeline stage and for behavior shared by all corpus jobs."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

import corpus_pipeline
from cropledger.cli import discover_jobs, main
from cropledger.llm import jobs, near_copies
from cropledger.llm.batches import limit_batch_size
from cropledger.llm.corpus import TABLES
from cropledger.sources.store import Store
from tests.llm.support import (
    WORD_PATTERN,
    documents,
    library_ids,
    brute_force_components,
    generate_text,
    reference_substring_dedup,
)
from tests.support import collect_rows

TABLE_JOBS = sorted(discover_jobs([jobs]).keys() - {"build_archive_derivatives"})


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, out_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir, out_dir)
    store = Store(spark, out_dir)
    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_dfs = [store.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    filtered, exact_deduped, near_deduped, substring_deduped = (
        dict(collect_rows(df.select("doc_id", "text"))) for df in stage_dfs
    )

    passing_df = jobs.apply_quality_rules(spark, corpus_dir).filter("kept")
    assert set(filtered) == {row.doc_id for row in passing_df.collect()}
    ids_by_ascending_priority = sorted(
        filtered, key=lambda doc_id: (len(filtered[doc_id]), -doc_id)
    )
    canonical_id_by_text = {
        "".join(WORD_PATTERN.findall(filtered[doc_id])): doc_id
        for doc_id in ids_by_ascending_priority
    }
    assert set(exact_deduped) == set(canonical_id_by_text.values())
    assert set(near_deduped) == set(
        brute_force_components(list(exact_deduped.items())).values()
    )
    reference = reference_substring_dedup(list(near_deduped.items()), 100)
    assert substring_deduped == {
        doc_id: kept_bytes.decode(errors="ignore")
        for doc_id, (kept_bytes, _) in reference.items()
        if kept_bytes
    }
    assert (
        len(filtered) > len(exact_deduped) > len(near_deduped)
        and substring_deduped != near_deduped
    )
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()

    tokens_by_doc = defaultdict(list)
    for chunk in packed_df.sort("piece").collect():
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 2] for doc_id, text in substring_deduped.items()
    }

    corpus_pipeline.run(spark, corpus_dir, out_dir)
    assert Store(spark, out_dir).paths("packing") == store.paths("packing")


def test_stages_preserve_conflicting_columns_and_deduplicate_rows(spark, out_dir):
    conflicting_columns = (
        "kept n_words failed_bits given spans kept_text text_hash digest doc found"
    )
    rows = [(1, generate_text(30, 1))] * 2 + [
        (None, generate_text(30, 2)),
        (2, None),
        (3, generate_text(60, 1)),
    ]
    docs_df = documents(spark, rows, conflicting_columns)
    store = Store(spark, out_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store.replace(name, stage(spark, docs_df, out_dir))
    expected = [
        (None, generate_text(30, 2)),
        (1, generate_text(30, 1)),
        (3, generate_text(60, 1)[len(generate_text(30, 1)) :]),
    ]
    assert collect_rows(docs_df.sort("doc_id")) == [
        (*row, *["own"] * 10) for row in expected
    ]


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_empty_input_tables_produce_empty_output(name, spark, deliver, out_dir):
    input_dir = deliver(**dict.fromkeys(TABLES, []))
    assert main([name, input_dir, "--out", out_dir, "--show", "0"], [jobs]) == 0
    assert Store(spark, out_dir).rows_written(name) == 0


def test_pipeline_handles_empty_corpus(spark, deliver):
    assert corpus_pipeline.run(spark, deliver(documents=[])).isEmpty()


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.partitionId() == 0 and context.attemptNumber() == 0:
            raise OSError("this task is lost on purpose")

    rows = [
        (doc_id, generate_text(40 + doc_id % 2, doc_id // 3)) for doc_id in range(30)
    ]
    docs_df = documents(spark, rows)
    groups_df = near_copies.near_duplicate_groups(
        docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    )
    actual = collect_rows(groups_df.select("doc_id", "component_id"))
    assert sorted(actual) == sorted(brute_force_components(rows).items())


def test_batches_are_split_and_coalesced_to_size_limit():
    texts = ["x" * size for size in (10, 10, 5000, 400, 400, 400, 10)]
    input_batches = [
        pa.record_batch({"text": part}) for part in (texts[:1], texts[1:6], texts[6:])
    ]
    batches = list(limit_batch_size(input_batches, 1000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert (
        all(len(batch) == 1 or batch.nbytes <= 1000 for batch in batches)
        and len(batches) <= 4
    )
