"""Tests for suffix arrays and substring deduplication against brute-force references."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropledger.llm import jobs, repeats
from cropledger.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    documents,
    generate_text,
    read_documents,
    reference_substring_dedup,
)
from tests.support import collect_rows


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(b"aaab\0\xff"), max_size=150), st.integers(1, 4))
def test_suffix_array_matches_naive_sort(pattern, repeat_count):
    text = bytes(pattern) * repeat_count
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_substring_dedup_job_matches_reference(spark, corpus_dir):
    rows = read_documents(corpus_dir)
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, spans) in reference_substring_dedup(rows, 100).items()
    ]
    result_df = jobs.remove_repeated_passages(spark, corpus_dir).drop("spans")
    assert sorted(collect_rows(result_df)) == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_substring_is_split_across_blocks_and_deduplicated_exactly(
    spark, monkeypatch
):
    max_block_sizes = []
    original_partitioner = repeats._deal

    def spy_partitioner(*args):
        blocks_df = original_partitioner(*args)
        sizes_df = (
            blocks_df.selectExpr("block", "length(data) AS size")
            .groupBy("block")
            .sum("size")
        )
        max_block_sizes.append(max(size for _, size in collect_rows(sizes_df)))
        return blocks_df

    monkeypatch.setattr(repeats, "_deal", spy_partitioner)
    rng = random.Random(1)
    passage = generate_text(40, 0)
    texts = [
        generate_text(2, n + 1) + passage[rng.randrange(60) :] + generate_text(1, -n)
        for n in range(400)
    ]
    rows = list(
        enumerate([*texts, "a" * 16, "b" * 17, "xyz" * 2000, "c" * 15, "c" * 15])
    )
    result_rows = repeats.remove_duplicate_substrings(
        documents(spark, rows), width=16, block_bytes=4096
    ).collect()
    actual = {
        row.doc_id: (row.kept_bytes, list(map(tuple, row.spans))) for row in result_rows
    }
    assert actual == reference_substring_dedup(rows, 16)
    assert len(max_block_sizes) > 1 and max(max_block_sizes) < sum(map(len, texts)) / 4


def test_handles_duplicate_rows_null_ids_partial_utf8_and_conflicting_columns(spark):
    rows = [(1, "0123456789é")] * 2 + [
        (2, "0123456789è!"),
        (2, "other"),
        (None, "0123456789"),
    ]
    docs_df = documents(spark, rows, "spans data start end text_hash kept_text")
    result_df = repeats.remove_duplicate_substrings(docs_df, width=10).sort(
        "doc_id", "text"
    )
    assert collect_rows(
        result_df.select("doc_id", "kept_bytes", "kept_text", "text_hash")
    ) == [
        (None, b"", "", "own"),
        *[(1, "0123456789é".encode(), "0123456789é", "own")] * 2,
        (2, b"\xa8!", "!", "own"),
        (2, b"other", "other", "own"),
    ]
