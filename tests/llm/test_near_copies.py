"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cropledger.llm import jobs, near_copies
from cropledger.llm.components import connected_components
from cropledger.llm.sketches import SimilarityConfig, SketchIndex
from cropledger.sources.scratch import materialize
from tests.llm.support import (
    documents,
    min_reachable_ids,
    brute_force_components,
    generate_text,
    reference_shingles,
    read_documents,
)
from tests.support import collect_rows


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = str(rng.random())
    return " ".join(words)


def test_job_matches_brute_force_components(spark, corpus_dir):
    rows = read_documents(corpus_dir)
    component_ids = brute_force_components(rows)
    expected = [
        (
            doc_id,
            len(reference_shingles(text)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text in rows
    ]
    result_df = jobs.group_near_copies(spark, corpus_dir).drop("group_size")
    assert sorted(collect_rows(result_df)) == sorted(expected)


def test_large_groups_chains_and_borderline_pairs_match_brute_force(spark, monkeypatch):
    probe_calls = []
    original_draw_probes = near_copies._draw_probes
    monkeypatch.setattr(
        near_copies,
        "_draw_probes",
        lambda *args: probe_calls.append(1) or original_draw_probes(*args),
    )
    rng = random.Random(2)
    base_text = generate_text(120, 0)
    chain = [generate_text(100, 1)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    group = [apply_random_edits(base_text, rng.randint(1, 4), rng) for _ in range(150)]
    boilerplate = [
        f"{generate_text(80, 2)} {generate_text(rng.randint(8, 30), 10 + i)}"
        for i in range(60)
    ]
    # Sharing 75 of 100 shingles just meets the Jaccard threshold; 74 does not.
    borderline = [
        generate_text(104, 3),
        generate_text(79, 3),
        generate_text(104, 4),
        generate_text(78, 4),
    ]
    texts = (
        chain + group + boilerplate + borderline + [base_text.replace("a", "A")] * 80
    )
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    result_df = near_copies.near_duplicate_groups(
        documents(spark, rows), block_shingles=2000
    )
    assert dict(
        collect_rows(result_df.select("doc_id", "component_id"))
    ) == brute_force_components(rows)
    assert len(probe_calls) > 1


def test_avoids_all_pairs_comparison_for_templated_pages(spark, monkeypatch):
    probe_counts = []
    original_meetings = near_copies._meetings

    def record_probe_count(probes_df):
        probe_counts.append(probes_df.dropna(subset="own_probes").count())
        return original_meetings(probes_df)

    monkeypatch.setattr(near_copies, "_meetings", record_probe_count)
    templated_texts = [
        f"{generate_text(100, 0)} {generate_text(20 + i % 30, i + 1)}"
        for i in range(600)
    ]
    rows = list(enumerate([*templated_texts, generate_text(100, 0)]))
    result_df = near_copies.near_duplicate_groups(
        documents(spark, rows), block_shingles=2000
    )
    assert dict(
        collect_rows(result_df.select("doc_id", "component_id"))
    ) == brute_force_components(rows)
    assert sum(probe_counts) < 50


def test_handles_blank_texts_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a b"),
        (4, "a b"),
        (5, "A\nb"),
        (None, "a b"),
    ]
    docs_df = documents(
        spark, [*rows, (6, "É"), (7, "é")], "node kept text_hash sketch"
    )
    deduplicated_df = near_copies.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        2,
        3,
        4,
        4,
        6,
        7,
    ]


def test_candidates_match_bottom_k_jaccard_estimate():
    rng = random.Random(3)
    config = SimilarityConfig(sketch_size=16, miss_chance=0.01)
    sketches = [
        sorted(rng.sample(range(40), rng.randint(5, 38)))[:16] for _ in range(200)
    ]
    index = SketchIndex(list(map(np.array, sketches)), config)

    def meets_threshold(left, right):
        union = sorted({*left, *right})[:16]
        return 16 * len({*union} & {*left} & {*right}) >= config.least_shared * len(
            union
        )

    for sketch in sketches[:30]:
        candidates = index.candidates(np.array(sketch), np.ones(len(sketches), bool))
        assert sorted(candidates) == [
            i for i, other in enumerate(sketches) if meets_threshold(sketch, other)
        ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_connected_components_across_batches(spark):
    path = random.Random(4).sample(range(100, 1000), 24)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(60)),
        (2000, 2001),
        (2001, 2000),
    ]
    table = pa.table(dict(zip(("node", "parent"), zip(*edges))))
    components_df = connected_components(
        materialize(spark.createDataFrame(table).repartition(4)), contraction_bytes=256
    )
    expected = {
        node: root for node, root in min_reachable_ids(edges).items() if node != root
    }
    assert sorted(collect_rows(components_df)) == sorted(expected.items())
