"""Exact substring deduplication: use suffix arrays to remove passages seen earlier in the corpus.

A corpus-wide suffix array would not fit in one task, so the corpus is first partitioned into
blocks that co-locate identical windows:

1. Each window gets an anchor derived only from its bytes. A window whose anchor occurs once has no
   duplicate. The rest are partitioned by ``home``, the id of one text piece containing the anchor.
2. Consecutive windows usually share a home, so they are shuffled as a single text region.
3. Each block of homes sorts its suffixes and flags every occurrence of a window after the first.

A skewed home with too much text is sharded across several blocks. The first occurrences from each
shard are then repartitioned with whole windows as anchors, until no home is sharded. Hashes are
used only for partitioning; duplicates are detected by comparing bytes.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropledger.llm.arrays import run_start_mask, run_starts_and_lengths
from cropledger.llm.batches import (
    to_bytes_and_offsets,
    map_batches,
    map_groups,
    with_computed_columns,
)
from cropledger.llm.corpus import (
    IDENTITY_COLUMNS,
    identity,
    materialize_and_clean_up,
    shuffle_partitions,
    text_or_empty,
    join_annotations,
    join_group_summary,
)
from cropledger.llm.windows import (
    WORD_BYTES,
    find_anchor_runs,
    has_earlier_duplicate,
    find_window_starts,
)
from cropledger.sources.scratch import materialize, materialize_with_metrics

WINDOW_BYTES = 100

# Anchor width as a fraction of the window. Longer anchors match by chance less often, but more are needed.
ANCHOR_SHARE = 0.4

# Average bytes of text per suffix array, and the size above which a home is sharded.
BLOCK_BYTES = 2**19

_ANCHOR_BATCH_BYTES = 2**18
_STRETCH = "doc_id bigint, text_hash bigint, start bigint, end bigint, data binary"


def remove_duplicate_substrings(
    docs: DataFrame, width: int = WINDOW_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that also occurs earlier.

    Earlier means in a document with a lower ``doc_id``, or at a lower offset in the same document.
    Text is treated as UTF-8 and null as empty, and all matching is against the original input.
    Every row is returned with these columns added or replaced:

    - ``spans``: the maximal removed spans as byte offsets (``start``, exclusive ``end``);
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes as text, dropping partially removed characters.

    Rows with the same id and text count as one document, not as duplicates of each other.
    Different texts with the same id are ordered by text hash, and null ids sort last.
    """
    spans = find_duplicate_spans(docs, width, block_bytes)
    spans_by_doc = spans.groupBy(*IDENTITY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    annotated = join_annotations(docs, spans_by_doc).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    input_col = F.struct(text_or_empty().cast("binary").alias("data"), "spans")
    return with_computed_columns(
        annotated, input_col, _remove_spans, "kept_bytes binary, kept_text string"
    )


def find_duplicate_spans(
    docs: DataFrame, width: int = WINDOW_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the spans ``remove_duplicate_substrings`` removes: identity columns, ``start``, ``end``."""
    if not WORD_BYTES <= width <= block_bytes // 4:
        raise ValueError(
            f"width must lie between {WORD_BYTES} and a quarter of block_bytes"
        )

    def compute_spans() -> DataFrame:
        # A piece's windows fill at most half a block, even when shuffled individually, so the
        # number of shards per home at least halves on every pass.
        pieces = _split_into_chunks(
            docs, min(block_bytes // (2 * width), _ANCHOR_BATCH_BYTES), width
        )
        anchor_width = max(WORD_BYTES, round(ANCHOR_SHARE * width))
        span_dfs = []
        while True:
            blocks = _deal(pieces, width, anchor_width, block_bytes)
            block_results, metrics = materialize_with_metrics(
                map_groups(
                    blocks,
                    ["block"],
                    partial(_find_block_duplicates, width=width),
                    _STRETCH,
                ),
                unsettled=F.count("data"),
            )
            span_dfs.append(block_results.filter("end IS NOT NULL").drop("data"))
            if not metrics["unsettled"]:
                return _merge_overlapping_spans(
                    reduce(DataFrame.union, span_dfs), IDENTITY_COLUMNS
                )
            pieces = block_results.filter("data IS NOT NULL").drop("end")
            anchor_width = width

    return materialize_and_clean_up(docs.sparkSession, compute_spans)


def _split_into_chunks(docs: DataFrame, windows: int, width: int) -> DataFrame:
    """Split texts into overlapping pieces so that each window falls in exactly one piece."""
    texts = docs.select(*identity(), text_or_empty().cast("binary").alias("data"))
    last_start = F.length("data").cast("bigint") - width
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(windows)))
    piece_data = F.substring("data", F.col("start") + 1, windows + width - 1)
    return texts.withColumn("start", F.explode(starts)).withColumn("data", piece_data)


def _deal(
    pieces: DataFrame, width: int, anchor_width: int, block_bytes: int
) -> DataFrame:
    """Assign each candidate region to a ``block``, setting ``split`` if its home is sharded."""
    pieces = pieces.withColumn("piece", F.xxhash64(*IDENTITY_COLUMNS, "start"))
    region_size = F.col("end") - F.col("start") + width - 1
    regions, metrics = materialize_with_metrics(
        _find_candidate_regions(pieces, width, anchor_width).select(
            "piece", "home", F.col("start").alias("offset"), region_size.alias("size")
        ),
        size=F.sum("size"),
    )
    min_blocks = math.ceil((metrics["size"] or 0) / block_bytes)
    n_blocks = max(min_blocks, shuffle_partitions(pieces.sparkSession))
    shard_counts = regions.groupBy("home").agg(
        F.ceil(F.sum("size") / block_bytes).alias("shards")
    )
    salt = F.pmod(F.xxhash64("piece", "offset"), F.coalesce("shards", F.lit(1)))
    regions_with_shards = join_group_summary(
        regions, shard_counts.filter("shards > 1"), ["home"], ["piece"], "left"
    )
    assignments = regions_with_shards.select(
        "piece",
        "offset",
        "size",
        F.pmod(F.pmod("home", n_blocks) + salt, n_blocks).alias("block"),
        F.col("shards").isNotNull().alias("split"),
    )
    return pieces.join(assignments.hint("shuffle_hash"), "piece").select(
        "block",
        "split",
        *IDENTITY_COLUMNS,
        (F.col("start") + F.col("offset")).alias("start"),
        F.substring("data", F.col("offset") + 1, F.col("size")).alias("data"),
    )


def _find_candidate_regions(
    pieces: DataFrame, width: int, anchor_width: int
) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once, per piece and home."""

    def find_anchors(batch: pa.RecordBatch) -> dict:
        anchor_runs = find_anchor_runs(
            *to_bytes_and_offsets(batch["data"]), width, anchor_width
        )
        return {**anchor_runs, "piece": batch["piece"].take(anchor_runs["stretch"])}

    schema = "anchor bigint, piece bigint, offset int, windows int, places int"
    anchors = materialize(
        map_batches(
            pieces.select("piece", "data"), find_anchors, schema, _ANCHOR_BATCH_BYTES
        )
    )
    anchor_homes = anchors.groupBy("anchor").agg(
        F.min("piece").alias("home"), F.sum("places").alias("places")
    )
    # AQE can split a skewed anchor's partition only if both sides are shuffled for the join.
    anchor_homes = materialize(anchor_homes.filter("places > 1").drop("places"))
    candidates = anchors.join(anchor_homes.hint("shuffle_hash"), "anchor").select(
        "piece",
        "home",
        F.col("offset").alias("start"),
        F.expr("offset + windows AS end"),
    )
    return _merge_overlapping_spans(candidates, ["piece", "home"])


def _merge_overlapping_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge adjacent or overlapping spans per key. Each key covers at most one document."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    return (
        spans.withColumn("opens", is_run_start)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_block_duplicates(regions: pa.Table, width: int) -> dict:
    """Return a block's duplicate spans (``end`` set) and spans needing another pass (``data`` set)."""
    regions = regions.sort_by([(name, "ascending") for name in IDENTITY_COLUMNS])
    data, offsets = to_bytes_and_offsets(regions["data"].combine_chunks())
    doc_ids = regions["doc_id"]
    keys = (doc_ids.is_null(), doc_ids.fill_null(0), regions["text_hash"])
    doc_ranks = np.cumsum(
        np.any([run_start_mask(key.to_numpy()) for key in keys], axis=0)
    )
    starts, region_idx = find_window_starts(offsets, width)
    shift = regions["start"].to_numpy() - offsets[:-1]
    is_duplicate = has_earlier_duplicate(
        data, starts, ((doc_ranks << 32) + shift)[region_idx] + starts, width
    )

    run_starts, run_lengths = run_starts_and_lengths(
        run_start_mask(region_idx) | run_start_mask(is_duplicate)
    )
    should_emit = (
        is_duplicate[run_starts] | regions["split"].to_numpy()[region_idx[run_starts]]
    )
    run_starts = run_starts[should_emit]
    sizes = run_lengths[should_emit] + width - 1
    starts, region_idx, is_duplicate = (
        starts[run_starts],
        region_idx[run_starts],
        is_duplicate[run_starts],
    )
    unresolved_data = [
        None if is_resolved else data[start : start + size].tobytes()
        for start, size, is_resolved in zip(
            starts.tolist(), sizes.tolist(), is_duplicate.tolist()
        )
    ]
    return {
        **{
            name: regions[name].take(region_idx).combine_chunks()
            for name in IDENTITY_COLUMNS
        },
        "start": starts + shift[region_idx],
        "end": pa.array(starts + shift[region_idx] + sizes, mask=~is_duplicate),
        "data": pa.array(unresolved_data, pa.binary()),
    }


def _remove_spans(marked: pa.StructArray) -> list[dict]:
    rows = []
    for data, spans in zip(
        marked.field("data").to_pylist(), marked.field("spans").to_pylist()
    ):
        offsets = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(data),
        ]
        segments = [data[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
        text = "".join(segment.decode(errors="ignore") for segment in segments)
        rows.append({"kept_bytes": b"".join(segments), "kept_text": text})
    return rows
