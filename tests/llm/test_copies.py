"""Test the cuckoo filter against a Counter, and exact deduplication against reference SQL."""

import random
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from cropledger.llm import copies, jobs, sql
from cropledger.llm.copies import DedupIndex, drop_copies
from cropledger.llm.cuckoo import CuckooFilter
from cropledger.sources.store import Store
from tests.llm.support import documents
from tests.support import assert_matches_sql, collect_rows


def digest(value: int) -> bytes:
    return sha256(b"%d" % value).digest()


def get_keep_ids(index: DedupIndex) -> dict[int, int]:
    return dict(collect_rows(index.groups().select("doc_id", "keep_id")))


def test_filter_tracks_inserts_and_deletes_across_resizes():
    rng = random.Random(0)
    cuckoo = CuckooFilter(2)
    expected_counts = Counter()
    for _ in range(20_000):
        key = digest(rng.randrange(6000))
        if rng.random() < 0.6:
            assert cuckoo.insert(key) or not expected_counts[key]
            expected_counts[key] += 1
        else:
            cuckoo.delete(key)
            expected_counts[key] = max(0, expected_counts[key] - 1)
    assert dict(CuckooFilter.restored(**cuckoo.stored()).items()) == +expected_counts
    assert len(+expected_counts) / 4 <= cuckoo.buckets <= len(+expected_counts)
    lookup_filter = CuckooFilter.restored(cuckoo.stored()["fingerprints"])
    assert all(key in lookup_filter for key in +expected_counts)
    assert sum(digest(-i) in lookup_filter for i in range(1, 20_000)) < 10


def test_deleting_false_positive_preserves_inserted_digest():
    cuckoo = CuckooFilter()
    colliding_digest = digest(1)[:-1] + b"!"
    cuckoo.insert(digest(1))
    assert colliding_digest in cuckoo
    cuckoo.delete(colliding_digest)
    assert dict(cuckoo.items()) == {digest(1): 1}


def test_job_matches_sql(spark, corpus_dir, corpus_duck, as_on_a_cluster):
    result_df = jobs.group_exact_copies(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_duck, sql.EXACT_COPY_GROUPS)


def test_hash_collisions_do_not_merge_distinct_documents(spark, monkeypatch):
    original_keys = copies._keys
    constant_digest = F.lit(digest(0))
    monkeypatch.setattr(
        copies,
        "_keys",
        lambda df: original_keys(df).withColumn("digest", constant_digest),
    )
    index = DedupIndex.build(documents(spark, [(1, "ab"), (2, "cd"), (3, "a b")]))
    assert get_keep_ids(index) == {1: 3, 2: 2, 3: 3}


def test_saved_index_supports_inserts_and_deletes(spark, out_dir):
    initial_df = documents(spark, [(1, "a b"), (2, "ab"), (3, "gone"), (4, "single")])
    DedupIndex.build(initial_df).save(Store(spark, out_dir))
    index = DedupIndex.load(Store(spark, out_dir))
    index = index.delete(
        documents(spark, [(1, None), (3, None), (3, None), (99, None)])
    )
    index = index.insert(documents(spark, [(5, "sin gle"), (6, None)]))
    assert get_keep_ids(index) == {2: 2, 4: 5, 5: 5, 6: 6}
    incoming_df = documents(
        spark, [(7, "gone"), (8, "a\tb"), (9, " "), (10, "new")], "digest"
    )
    assert sorted(collect_rows(index.unseen(incoming_df))) == [
        (7, "gone", "own"),
        (10, "new", "own"),
    ]


def test_index_reshards_when_capacity_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_SHARD", 2)
    initial_index = DedupIndex.build(documents(spark, [(0, "0")]))
    resharded_index = initial_index.insert(
        documents(spark, [(i, str(i % 20)) for i in range(1, 40)])
    )
    assert resharded_index.shards == 20 > initial_index.shards
    assert get_keep_ids(resharded_index) == {i: i % 20 for i in range(40)}


def test_deduplication_handles_duplicate_rows_ties_and_null_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "ab "),
        (None, "a\nb"),
        (None, "x"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_copies(documents(spark, rows, "digest kept text_hash")).sort(
        "doc_id"
    )
    assert collect_rows(deduplicated_df) == [
        (*row, *["own"] * 3) for row in ((None, "x"), (2, "a b"), (4, None))
    ]
