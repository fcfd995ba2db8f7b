"""Tests for sequence packing: optimality conditions, lower bound and lossless round trip."""

import math
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropledger.llm import jobs, packing, patterns
from cropledger.llm.vocabulary import load_vocabulary
from tests.llm.support import documents, library_ids, read_documents
from tests.support import collect_rows

COUNTS = st.integers(0, 5) | st.integers(0, 10**9)
HISTOGRAMS = st.lists(COUNTS, min_size=1, max_size=40).map(
    lambda counts: np.array([0, *counts])
)


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_assigns_each_chunk_once_within_capacity(histogram):
    assigned_counts = np.zeros_like(histogram)
    for pattern, count in patterns.plan_sequences(histogram):
        assert 0 < sum(pattern) < len(histogram) and count > 0
        np.add.at(assigned_counts, list(pattern), count)
    assert assigned_counts.tolist() == histogram.tolist()


@settings(deadline=None)
@given(HISTOGRAMS)
def test_fitted_pattern_counts_are_least_squares_optimal(histogram):
    full_patterns = patterns.enumerate_full_patterns(histogram > 0)
    counts = patterns.fit_pattern_counts(full_patterns, histogram)
    matrix = (full_patterns[:, :, None] == np.arange(1, len(histogram))).sum(axis=1)
    neg_gradient = matrix @ (histogram[1:] - counts @ matrix) / max(1, histogram.max())
    assert (
        (counts >= 0).all()
        and (neg_gradient < 1e-7).all()
        and (neg_gradient[counts > 0] > -1e-7).all()
    )


def test_pattern_packing_beats_greedy_best_fit():
    histogram = np.zeros(11, int)
    histogram[[3, 4]] = 600, 300
    assert patterns.plan_sequences(histogram) == [((4, 3, 3), 300)]
    assert sum(count for _, count in patterns.best_fit_decreasing(histogram)) == 350


def test_packing_job_chunks_correctly_with_low_padding(
    spark, corpus_dir, as_on_a_cluster
):
    expected = []
    for doc_id, text in read_documents(corpus_dir):
        token_ids = np.array([*library_ids(text), 2], "<u4")
        chunk_ends = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        for chunk_index, (start, end) in enumerate(zip([0, *chunk_ends], chunk_ends)):
            expected.append(
                (doc_id, chunk_index, start, end - start, crc32(token_ids[start:end]))
            )
    packed_rows = collect_rows(jobs.pack_documents(spark, corpus_dir).sort("offset"))
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)

    sequence_lengths = defaultdict(int)
    for _, _, _, length, _, sequence_id, offset in packed_rows:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 1024
    assert len(sequence_lengths) <= 1.02 * math.ceil(
        sum(sequence_lengths.values()) / 1024
    )


def test_assembled_sequences_preserve_all_tokens(spark):
    rows = [
        (1, " a" * 7),
        (2, " a" * 8),
        (3, " b c"),
        (3, " b c"),
        (None, None),
        (4, ""),
    ]
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, rows, "ids length"), load_vocabulary(), 8
    )
    packed_df = packing.pack_chunks(
        chunks_df.selectExpr("*", "1 AS row", "2 AS offset", "3 AS given"), 8
    )
    actual = []
    for sequence in packing.assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, packing.TOKEN_ID_DTYPE).tolist()
        assert len(token_ids) == sequence.length <= 8
        for offset, length, doc_id, chunk_index in sequence.pieces:
            actual.append(
                (doc_id or 0, chunk_index, token_ids[offset : offset + length])
            )
    a, b, c = library_ids(" a b c")
    assert sorted(actual) == [
        (0, 0, [2]),
        (1, 0, [a] * 7 + [2]),
        (2, 0, [a]),
        (2, 1, [a] * 7 + [2]),
        *[(3, 0, [b, c, 2])] * 2,
        (4, 0, [2]),
    ]
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        packing.pack_chunks(chunks_df, 4)
