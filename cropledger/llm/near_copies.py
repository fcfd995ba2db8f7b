"""Near-duplicate detection using bottom-k sketches with a single hash function.

1. Texts with the same words are collapsed into one node.
2. An inverted index maps each sketch value to a posting list of nodes. Prefix filtering drops each
   node's most frequent values while guaranteeing that two similar sketches still share a list.
   This stops passages that occur in many documents from generating candidates.
3. Posting lists with the same minimum node are merged into a candidate group. Counting how many
   shingles each member shares with any other prunes most pairs that only share a template.
4. Each candidate group is split into blocks, and each (probe block, block) pair is compared in its
   own task. The task counts overlaps, filters on the union sketch and verifies on the full sets.
5. Probes are then removed from the group. Each iteration samples more probes than the last, but
   only from outside the group's largest component. A large cluster of near-duplicates therefore
   needs about one comparison per member, yet two nodes on the same posting list never end up in
   different components without having been compared.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropledger.llm.batches import map_groups, with_computed_columns
from cropledger.llm.components import connected_components
from cropledger.llm.corpus import (
    IDENTITY_COLUMNS,
    identity,
    materialize_and_clean_up,
    text_or_empty,
    join_annotations,
    join_group_summary,
)
from cropledger.llm.sketches import (
    ShingleSet,
    SimilarityConfig,
    merge_similar_components,
)
from cropledger.operators.columns import explode_range
from cropledger.operators.keyed import first_per_key
from cropledger.sources.scratch import materialize, materialize_with_metrics

# Average shingles per block. A node's weight is clamped to between 1/256 and 1/8 of a block.
BLOCK_SHINGLES = 2**16

# Factor by which the number of sampled probes grows with each iteration.
_PROBE_GROWTH = 8

# Sentinel component id for passive nodes, which share too few shingles to match each other.
_PASSIVE = -1


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the identity columns, ``n_shingles`` and near-duplicate group of each row in ``docs``.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, ``kept`` is true if
    that is the row's own id, and ``group_size`` is the number of rows in the group. A text that is
    null or has no words has no shingles and matches nothing. Repeated rows are grouped like any
    other duplicates. ``component_id`` is null only if every id in the component is null.
    """

    def find_groups() -> DataFrame:
        rows = materialize(_compute_sketches(docs, similarity))
        non_empty = rows.filter("n_shingles > 0")
        representatives = materialize(
            non_empty.groupBy("wording").agg(F.min("row").alias("node"))
        )
        nodes = rows.withColumnRenamed("row", "node").join(
            representatives.select("node").hint("shuffle_hash"), "node", "left_semi"
        )
        members = materialize(_candidate_groups(nodes, similarity))
        texts = _candidate_texts(docs, rows, members)
        components = _link_candidates(members, texts, similarity, block_shingles)
        assignments = non_empty.join(representatives, "wording").join(
            components, "node", "left"
        )
        assignments = assignments.unionByName(
            rows.filter("n_shingles = 0"), allowMissingColumns=True
        )
        group = F.coalesce("parent", "node", "row").alias("group")
        return _assign_component_ids(
            materialize(assignments.select(*IDENTITY_COLUMNS, "n_shingles", group))
        )

    return materialize_and_clean_up(docs.sparkSession, find_groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all columns unchanged."""
    duplicates = near_duplicate_groups(docs, similarity).filter("NOT kept")
    return join_annotations(docs, duplicates.select(*IDENTITY_COLUMNS), "left_anti")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> dict:
        shingle_sets = [ShingleSet(text, similarity) for text in texts.to_pylist()]
        return {
            "wording": [shingles.wording() for shingles in shingle_sets],
            "n_shingles": [len(shingles.hashes) for shingles in shingle_sets],
            "sketch": [shingles.sketch for shingles in shingle_sets],
        }

    schema = "wording binary, n_shingles bigint, sketch array<bigint>"
    texts = docs.select("doc_id", "text")
    return with_computed_columns(
        texts, text_or_empty().cast("binary"), sketch_batch, schema
    ).select(
        *identity(),
        "wording",
        "n_shingles",
        "sketch",
        F.monotonically_increasing_id().alias("row"),
    )


def _candidate_groups(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each ``node`` with the minimum node (``home``) of every posting list it shares."""
    min_overlap = F.ceil(
        F.size("sketch") * similarity.least_shared / similarity.sketch_size
    )
    postings = nodes.select("node", min_overlap.alias("needed"), "sketch")
    postings = postings.select("node", "needed", F.explode("sketch").alias("value"))
    # Adaptive query execution can split a skewed join key only if both sides are shuffled.
    value_counts = materialize(postings.groupBy("value").count().filter("count > 1"))
    # Prefix filter: the rarest value two candidates share is never among the `needed - 1` most
    # frequent values of either one.
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "value")
    prefix_postings = materialize(
        postings.join(value_counts.hint("shuffle_hash"), "value")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter("place >= needed")
        .select("value", "node")
    )
    list_stats = prefix_postings.groupBy("value").agg(
        F.min("node").alias("home"), F.count("*").alias("length")
    )
    shared_postings = join_group_summary(
        prefix_postings, list_stats.filter("length > 1"), ["value"], ["node"]
    )
    return shared_postings.select("home", "node").distinct()


def _candidate_texts(docs: DataFrame, rows: DataFrame, members: DataFrame) -> DataFrame:
    """Return the text and ``n_shingles`` of each node that belongs to a candidate group."""
    nodes = rows.select(*IDENTITY_COLUMNS, "n_shingles", F.col("row").alias("node"))
    candidates = nodes.join(members.select("node"), "node", "left_semi")
    texts = join_annotations(docs.select("doc_id", "text"), candidates, "inner").drop(
        "doc_id"
    )
    return materialize(first_per_key(texts, ["node"], ["n_shingles"]))


def _link_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Match nodes within each candidate group and return the connected components as star edges."""
    weight_sql = f"greatest(least(n_shingles, {block_shingles // 8}), {block_shingles // 256}, 1)"
    members = members.join(_prune_candidates(texts, similarity), "node").selectExpr(
        "home", "node", f"{weight_sql} AS weight", "passive", "node AS component"
    )
    compare = partial(_compare_blocks, similarity=similarity)
    components = None
    for iteration in count():
        assignments = _draw_probes(
            materialize(members), block_shingles, _PROBE_GROWTH**iteration
        )
        assignments, metrics = materialize_with_metrics(
            assignments, left=F.count_if("stays")
        )
        block_pairs = _meetings(assignments).join(texts.select("node", "text"), "node")
        edges = materialize(
            map_groups(
                block_pairs,
                ["home", "probes", "block"],
                compare,
                "node bigint, parent bigint",
            )
        )
        components = connected_components(
            edges if components is None else edges.union(components)
        )
        if not metrics["left"]:
            return components
        members = assignments.filter("stays").join(components, "node", "left")
        members = members.select(
            "home",
            "node",
            "weight",
            "passive",
            F.coalesce("parent", "node").alias("component"),
        )


def _prune_candidates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the nodes that share enough shingles with all other nodes combined to match any of them.

    If two sets match, the smaller would also match a set of its own size with the same overlap.
    A node whose overlap is below that bound is marked ``passive``; two passive nodes never match.
    """

    def hash_shingles(batch: pa.Array) -> dict:
        return {
            "hashes": [
                ShingleSet(text, similarity).hashes for text in batch.to_pylist()
            ]
        }

    shingle_sets = with_computed_columns(
        texts, F.col("text").cast("binary"), hash_shingles, "hashes array<bigint>"
    )
    shingles = materialize(
        shingle_sets.select("node", "n_shingles", F.explode("hashes").alias("hash"))
    )
    shared_hashes = materialize(shingles.groupBy("hash").count().filter("count > 1"))
    overlap_counts = (
        shingles.join(shared_hashes, "hash", "left_semi")
        .groupBy("node", "n_shingles")
        .count()
    )
    max_overlap = F.col("count")
    set_size = F.col("n_shingles")
    candidates = overlap_counts.filter(
        similarity.links(max_overlap, set_size + max_overlap)
    )
    return candidates.withColumn(
        "passive", ~similarity.links(max_overlap, 2 * set_size)
    )


def _draw_probes(
    members: DataFrame, block_shingles: int, most_blocks: int
) -> DataFrame:
    """Hash the members of unresolved candidate groups into blocks, and a sample into probe blocks.

    Pairs within one component, or among the passive members, need no comparison. No probes are
    therefore sampled from the largest such subset of each group.
    """
    subset_ids = F.array_compact(
        F.array("component", F.when(F.col("passive"), _PASSIVE))
    )
    subsets = members.withColumn("part", F.explode(subset_ids)).groupBy("home", "part")
    total_weight = F.sum(F.when(F.col("part") != _PASSIVE, F.col("weight")))
    group_stats = (
        subsets.agg(F.sum("weight").alias("weight"))
        .groupBy("home")
        .agg(
            F.ceil(total_weight / block_shingles).alias("blocks"),
            F.ceil((total_weight - F.max("weight")) / block_shingles).alias(
                "outer_blocks"
            ),
            F.max(F.struct("weight", "part"))["part"].alias("largest"),
        )
    )
    bucket = F.pmod(F.xxhash64("node", F.lit(most_blocks)), "outer_blocks")
    probe_block = F.when(
        ~F.array_contains(subset_ids, F.col("largest")) & (bucket < most_blocks), bucket
    )
    return join_group_summary(
        members, group_stats.filter("outer_blocks > 0"), ["home"], ["node"]
    ).select(
        *members.columns,
        "blocks",
        F.pmod(F.xxhash64("node"), "blocks").alias("own_block"),
        F.least("outer_blocks", F.lit(most_blocks)).alias("probe_blocks"),
        probe_block.alias("own_probes"),
        (probe_block.isNull() & (F.col("outer_blocks") > most_blocks)).alias("stays"),
    )


def _meetings(drawn: DataFrame) -> DataFrame:
    """Replicate each member's row for every (probe block, block) pair that it belongs to."""
    first_block = F.lit(0)
    probes = drawn.dropna(subset="own_probes")
    block_side = explode_range(drawn, first_block, F.col("probe_blocks") - 1, "probes")
    probe_side = explode_range(
        probes, first_block, F.col("blocks") - 1, "block"
    ).filter("block != own_block")
    block_side = block_side.withColumn("block", F.col("own_block"))
    return block_side.unionByName(
        probe_side.withColumn("probes", F.col("own_probes"))
    ).selectExpr(
        "home",
        "probes",
        "block",
        "node",
        "component",
        "probes <=> own_probes AS is_probe",
        "block = own_block AS is_listed",
    )


def _compare_blocks(meeting: pa.Table, similarity: SimilarityConfig) -> dict:
    old_ids = meeting["component"].to_numpy()
    probe_indices, block_indices = (
        np.flatnonzero(meeting[flag]) for flag in ("is_probe", "is_listed")
    )
    texts = meeting["text"].cast(pa.large_binary()).to_pylist()
    new_ids = merge_similar_components(
        texts, old_ids, probe_indices, block_indices, similarity
    )
    return {"node": old_ids[new_ids != old_ids], "parent": new_ids[new_ids != old_ids]}


def _assign_component_ids(assignments: DataFrame) -> DataFrame:
    groups = assignments.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("group_size")
    )
    labelled = join_group_summary(
        assignments, groups, ["group"], IDENTITY_COLUMNS
    ).drop("group")
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
