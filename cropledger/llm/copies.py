"""Exact deduplication using a sharded cuckoo filter of document digests.

Texts are compared with ASCII whitespace removed, and null is treated as empty. A digest missing
from the filter is guaranteed to be new. A filter hit may be a false positive, so the matching
documents are bucketed by digest and verified by comparing their content.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.llm.batches import map_batches, map_groups, with_computed_columns
from cropledger.llm.corpus import (
    IDENTITY_COLUMNS,
    identity,
    shuffle_partitions,
    text_or_empty,
    join_annotations,
    join_group_summary,
)
from cropledger.llm.cuckoo import CuckooFilter
from cropledger.operators.lookup import LookupTable
from cropledger.sources.scratch import materialize, materialize_with_metrics
from cropledger.sources.store import Store

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Maximum rows per shard when an index is built. It is resharded once it exceeds twice this.
ROWS_PER_SHARD = 100_000

_PARTS = ("fingerprints", "digests", "rows")
_SHARD = (
    "shard int, fingerprints binary, digests binary, rows binary, hits array<binary>"
)


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, returning the one row per text that ``DedupIndex.groups`` keeps.

    Ties on both length and id are broken arbitrarily. All columns pass through unchanged.
    """
    duplicates = materialize(DedupIndex.build(docs).groups().filter("group_size > 1"))
    canonical_ids = (
        duplicates.filter("kept").groupBy("digest", "doc_id").agg(F.min("text_hash"))
    )
    canonical_ids = canonical_ids.toDF("digest", *IDENTITY_COLUMNS).select(
        *IDENTITY_COLUMNS
    )
    canonical_docs = join_annotations(docs, canonical_ids, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return join_annotations(
        docs, duplicates.select(*IDENTITY_COLUMNS), "left_anti"
    ).union(canonical_docs)


@dataclass(frozen=True)
class DedupIndex:
    """Indexed documents, with one key per row and one filter per shard. Updates return a new index."""

    texts: DataFrame
    keys: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def build(cls, docs: DataFrame) -> DedupIndex:
        """Build an index from documents with ``doc_id`` and ``text`` columns."""
        return cls._of_keys(docs.select("doc_id", "text"), _keys(docs))

    @classmethod
    def load(cls, store: Store) -> DedupIndex:
        """Load an index written by ``save``."""
        tables = (store.read(f"copy_{name}") for name in ("texts", "keys", "filters"))
        return cls(*tables, store.notes["copy_shards"])

    def save(self, store: Store) -> None:
        """Write the index, including its texts, in a single commit."""
        with store.commit():
            store.replace_all(
                copy_texts=self.texts, copy_keys=self.keys, copy_filters=self.filters
            )
            store.note("copy_shards", self.shards)

    def insert(self, docs: DataFrame) -> DedupIndex:
        """Return a new index with ``docs`` added, without reading the texts already indexed."""
        new_keys = materialize(_keys(docs))
        texts = self.texts.union(docs.select("doc_id", "text"))
        keys = self.keys.union(new_keys)
        if keys.count() > 2 * ROWS_PER_SHARD * self.shards:
            return self._of_keys(texts, keys)
        return DedupIndex(
            texts,
            keys,
            _update_filters(self.filters, new_keys, 1, self.shards),
            self.shards,
        )

    def delete(self, ids: DataFrame) -> DedupIndex:
        """Return a new index without the given ``doc_id`` values. Unknown and null ids are ignored."""
        ids = ids.select("doc_id")
        deleted_keys = self.keys.join(ids, "doc_id", "left_semi")
        texts, keys = (
            df.join(ids, "doc_id", "left_anti") for df in (self.texts, self.keys)
        )
        return DedupIndex(
            texts,
            keys,
            _update_filters(self.filters, deleted_keys, -1, self.shards),
            self.shards,
        )

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose text does not match any indexed document."""
        keys = materialize(_keys(docs))
        probe_input = self.filters.select("shard", "fingerprints").unionByName(
            _with_shard(keys, self.shards), allowMissingColumns=True
        )
        hit_digests = map_groups(probe_input, ["shard"], _probe_shard, "digest binary")
        hits = LookupTable.stored(materialize(hit_digests))
        indexed = _fetch_matched_contents(self.texts, self.keys, hits, likely_few=True)
        indexed = indexed.select("digest", "content").distinct()
        duplicates = _fetch_matched_contents(docs, keys, hits).join(
            indexed, ["digest", "content"], "left_semi"
        )
        return join_annotations(docs, duplicates.select(*IDENTITY_COLUMNS), "left_anti")

    def groups(self) -> DataFrame:
        """Return each indexed row's identity, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

        Each duplicate group keeps the text with the most code points, then the lowest id (nulls
        last). Every row counts towards the group size, and rows that tie on both are all kept.
        """
        hits = LookupTable.stored(
            materialize(self.filters.select(F.explode("hits").alias("digest")))
        )
        candidates = _fetch_matched_contents(self.texts, self.keys, hits)
        groups = candidates.groupBy("digest", "content").agg(
            F.min("precedence").alias("best"), F.count("*").alias("group_size")
        )
        verified = join_group_summary(
            candidates, groups, ["digest", "content"], IDENTITY_COLUMNS
        ).select(
            *IDENTITY_COLUMNS,
            "digest",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("precedence") == F.col("best")).alias("kept"),
        )
        singletons = hits.join(
            self.keys, ["digest"], "left_anti", identity=IDENTITY_COLUMNS
        )
        return verified.union(
            singletons.select(
                *IDENTITY_COLUMNS, "digest", "doc_id", F.lit(1), F.lit(True)
            )
        )

    @classmethod
    def _of_keys(cls, texts: DataFrame, keys: DataFrame) -> DedupIndex:
        keys, metrics = materialize_with_metrics(keys, rows=F.count("*"))
        min_shards = math.ceil(metrics["rows"] / ROWS_PER_SHARD)
        num_shards = max(min_shards, shuffle_partitions(keys.sparkSession))
        return cls(texts, keys, _update_filters(None, keys, 1, num_shards), num_shards)


def _keys(docs: DataFrame) -> DataFrame:
    def compute_digests(texts: pa.Array) -> dict:
        contents = (
            text.translate(None, WHITE_SPACE.encode()) for text in texts.to_pylist()
        )
        return {"digest": [sha256(content).digest() for content in contents]}

    texts = docs.select("doc_id", "text")
    hashed = with_computed_columns(
        texts, text_or_empty().cast("binary"), compute_digests, "digest binary"
    )
    return hashed.select(*identity(), "digest")


def _fetch_matched_contents(
    docs: DataFrame, keys: DataFrame, hits: LookupTable, likely_few: bool = False
) -> DataFrame:
    """Return the whitespace-stripped content of each row whose digest is in ``hits``."""
    candidates = hits.join(
        keys, ["digest"], "left_semi", identity=IDENTITY_COLUMNS
    ).distinct()
    precedence = F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    )
    content = F.regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", "")
    return materialize(
        join_annotations(
            docs.select("doc_id", "text"), candidates, "inner", likely_few
        ).select(
            *identity(),
            "digest",
            content.alias("content"),
            precedence.alias("precedence"),
        )
    )


def _with_shard(keys: DataFrame, num_shards: int) -> DataFrame:
    """Assign digests to shards, pre-aggregating each batch so that hot keys do not cause skew."""

    def count_digests(batch: pa.RecordBatch) -> dict:
        counts = Counter(batch["digest"].to_pylist())
        return {"digest": list(counts), "change": list(counts.values())}

    digest_counts = map_batches(
        keys.select("digest"), count_digests, "digest binary, change bigint"
    )
    return digest_counts.withColumn(
        "shard", F.pmod(F.xxhash64("digest"), num_shards).cast("int")
    )


def _update_filters(
    filters: DataFrame | None, keys: DataFrame, sign: int, num_shards: int
) -> DataFrame:
    changes = _with_shard(keys, num_shards).withColumn("change", sign * F.col("change"))
    if filters is not None:
        changes = changes.unionByName(filters, allowMissingColumns=True)
    return materialize(map_groups(changes, ["shard"], _update_shard, _SHARD))


def _update_shard(rows: pa.Table) -> list[dict]:
    """Apply inserts and deletes to a shard's filter, which is serialized in the null-digest row."""
    cuckoo, hits = CuckooFilter(), set()
    for state in rows.filter(rows["digest"].is_null()).to_pylist():
        cuckoo, hits = CuckooFilter.restored(*map(state.get, _PARTS)), set(
            state["hits"]
        )
    changes = rows.select(["digest", "change"]).drop_null()
    for digest, delta in zip(*changes.to_pydict().values()):
        if delta < 0:
            cuckoo.delete(digest, -delta)
        elif cuckoo.insert(digest, delta) or delta > 1:
            hits.add(digest)
    remaining_hits = sorted(digest for digest in hits if digest in cuckoo)
    return [
        {"shard": rows["shard"][0].as_py(), **cuckoo.stored(), "hits": remaining_hits}
    ]


def _probe_shard(rows: pa.Table) -> list[dict]:
    digests = set(rows["digest"].drop_null().to_pylist())
    filters = map(CuckooFilter.restored, rows["fingerprints"].drop_null().to_pylist())
    return [
        {"digest": digest}
        for cuckoo in filters
        for digest in digests
        if digest in cuckoo
    ]
