"""Pack tokenised documents into few sequences, splitting only those longer than a sequence.

Spark builds a histogram of chunk lengths. The packing plan computed from it maps ranges of
same-length chunks to ranges of sequences, so a chunk's position is determined by its length and
its row number among the chunks of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.llm.arrays import lengths_to_offsets, concat_ranges
from cropledger.llm.batches import from_bytes_and_offsets, map_batches
from cropledger.llm.bpe import INDEX_BYTES, encode
from cropledger.llm.patterns import PackingPlan, plan_sequences
from cropledger.llm.vocabulary import Vocabulary
from cropledger.operators.lookup import LookupTable
from cropledger.operators.ordering import with_row_number
from cropledger.sources.scratch import materialize
from cropledger.sources.tables import create_small_table

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLOT_COLUMNS = (
    "length",
    "first_number",
    "last_number",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each row, append ``eos_token_id``, and split into chunks that fit a sequence.

    Returns one row per chunk with ``doc_id``, a zero-based ``piece`` index, ``start``, ``length``
    and ``ids`` as little-endian 32-bit integers. Only a document's first chunk can be shorter than
    ``capacity``. Null or empty text yields just ``eos_token_id``. Duplicate rows are each chunked.
    """

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids = encode(batch["text"], vocabulary)
        offsets = token_ids.offsets.to_numpy()
        tokens = np.insert(
            token_ids.values.to_numpy(), offsets[1:], eos_token_id
        ).astype(TOKEN_ID_DTYPE)
        doc_lengths = np.diff(offsets) + 1
        n_chunks = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
        chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        end = doc_lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
        length = np.minimum(end, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": end - length,
            "length": length,
            "ids": from_bytes_and_offsets(
                tokens, lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
            ),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(docs.select("doc_id", "text"), chunk_batch, schema, INDEX_BYTES)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace each chunk's zero-based ``sequence_id`` and its ``offset`` in that sequence.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Chunks are packed without gaps. Those of equal length are assigned
    in a deterministic pseudo-random order based on their ids. Duplicate rows each get their own slot.
    """
    chunks = chunks.drop("sequence_id", "offset")
    materialized = materialize(
        chunks.select(
            F.struct("*").alias("given"), F.monotonically_increasing_id().alias("row")
        )
    )
    sort_key = F.xxhash64("given.doc_id", "given.piece").alias("draw")
    lengths = materialized.select(
        "row", sort_key, F.col("given.length").cast("bigint").alias("length")
    )
    slots = list(
        _iter_slot_assignments(
            plan_sequences(_build_length_histogram(lengths, capacity))
        )
    )
    schema = ", ".join(f"{name} bigint" for name in _SLOT_COLUMNS)
    slots_df = create_small_table(chunks.sparkSession, slots, schema)
    slot_lookup = LookupTable.measured(slots_df, 16 * len(_SLOT_COLUMNS) * len(slots))

    numbered = with_row_number(lengths, ["length"], ["draw", "row"], "number")
    assignments = (
        slot_lookup.join(numbered, ["length"], identity=["row"])
        .filter("number BETWEEN first_number AND last_number")
        .selectExpr(
            "row",
            "first_sequence + (number - first_number) DIV each AS sequence_id",
            "first_offset + (number - first_number) % each * length AS offset",
        )
    )
    packed_chunks = materialized.join(assignments.hint("shuffle_hash"), "row")
    return packed_chunks.select("given.*", "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, unpadded ``ids`` and ordered ``pieces``."""
    chunk_metadata = F.struct("offset", "length", "doc_id", "piece")
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct(chunk_metadata.alias("piece"), "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("parts")
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "length",
        token_ids.alias("ids"),
        F.col("parts.piece").alias("pieces"),
    )


def _build_length_histogram(lengths: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n_chunks in lengths.groupBy(length_or_zero).count().collect():
        histogram[length] = n_chunks
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _iter_slot_assignments(plan: PackingPlan) -> Iterator[dict]:
    """For each length in each pattern, yield a range of chunks and their starting position."""
    assigned, sequence_id = Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            first_number = assigned[length] + 1
            assigned[length] += per_sequence * n_sequences
            yield dict(
                zip(
                    _SLOT_COLUMNS,
                    (
                        length,
                        first_number,
                        assigned[length],
                        per_sequence,
                        sequence_id,
                        offset,
                    ),
                )
            )
            offset += per_sequence * length
        sequence_id += n_sequences
