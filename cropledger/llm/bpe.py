"""Byte-level BPE using an inverted index of token pairs. Ids match the tokenizers library.

Instead of merging word by word, a task flattens the distinct words of its partition, one bounded
batch at a time, and indexes the positions of every mergeable pair. Merges are applied in ascending
rank order, each vectorized over all its positions, and only the pairs adjacent to a merge are
reindexed.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cropledger.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    run_starts_and_lengths,
)
from cropledger.llm.batches import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    split_by_size,
    with_computed_columns,
)
from cropledger.llm.pretokens import find_pretoken_bounds
from cropledger.llm.vocabulary import NO_MERGE, Vocabulary

# Bytes of text per pair index. Larger values re-merge fewer words but use more memory.
INDEX_BYTES = 8 * 2**20

_SLICE_BYTES = 2**19
_SLICE_POSITIONS = 2**18
_NONE = -1


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``ids``, the token ids of the full ``text`` (empty for null or empty text).

    Special tokens are not added, but any that appear literally in the text are mapped to their
    ids. Rows are processed independently, so duplicates are preserved.
    """

    def compute(texts: pa.Array) -> dict:
        return {"ids": encode(texts, vocabulary)}

    return with_computed_columns(docs, "text", compute, "ids array<int>", INDEX_BYTES)


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids``, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return with_computed_columns(
        df, "ids", lambda ids: {"decoded": decode(ids, vocabulary)}, "decoded string"
    )


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``with_token_ids`` and then ``with_decoded_text`` in a single Python UDF pass."""

    def compute(texts: pa.Array) -> dict:
        ids = encode(texts, vocabulary)
        return {"ids": ids, "decoded": decode(ids, vocabulary)}

    return with_computed_columns(
        docs, "text", compute, "ids array<int>, decoded string", INDEX_BYTES
    )


def encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    words, words_per_text = [], []
    for chunk in split_by_size(texts, _SLICE_BYTES):
        data, offsets = to_bytes_and_offsets(chunk)
        word_offsets = find_pretoken_bounds(data, offsets, vocabulary.added)
        words.append(from_bytes_and_offsets(data, word_offsets))
        words_per_text.append(np.diff(word_offsets.searchsorted(offsets)))
    if not any(map(len, words)):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    del words
    ids_per_word = (
        PairIndex(dict_encoded.dictionary, vocabulary)
        .merge_all()
        .take(dict_encoded.indices)
    )
    text_offsets = ids_per_word.offsets.take(
        lengths_to_offsets(np.concatenate(words_per_text))
    )
    return pa.ListArray.from_arrays(text_offsets, ids_per_word.values)


def decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to text."""
    texts = [pa.array([], pa.string())]
    for chunk in split_by_size(ids, _SLICE_BYTES):
        flat_ids = chunk.flatten().fill_null(_NONE).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(vocabulary.spellings))
        data, token_offsets = to_bytes_and_offsets(
            vocabulary.spellings.take(pa.array(flat_ids, mask=is_unknown))
        )
        offsets = token_offsets[
            lengths_to_offsets(chunk.value_lengths().fill_null(0).to_numpy())
        ]
        raw_texts = from_bytes_and_offsets(data, offsets).to_pylist()
        texts.append(
            pa.array([text.decode(errors="replace") for text in raw_texts], pa.string())
        )
    return pa.concat_arrays(texts)


class PairIndex:
    """Words stored as doubly linked lists of tokens, with an index from merge rank to positions.

    A pair is identified by the position of its left token. Entries invalidated by a merge stay in
    the index and are filtered out lazily using ``rank_at``.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, self.bounds = to_bytes_and_offsets(words)
        self.vocabulary = vocabulary
        self.tokens = vocabulary.byte_ids[data]
        self.before = np.arange(-1, len(data) - 1, dtype=np.int32)
        self.after = np.arange(1, len(data) + 1, dtype=np.int32)
        self.before[self.bounds[:-1]] = self.after[self.bounds[1:] - 1] = _NONE
        added_tokens = pa.array(list(vocabulary.added), pa.large_binary())
        for word_idx in pc.indices_nonzero(pc.is_in(words, added_tokens)).to_pylist():
            start, end = self.bounds[word_idx : word_idx + 2]
            self.tokens[start:end] = self.after[start:end] = _NONE
            self.tokens[start] = vocabulary.added[words[word_idx].as_py()]

        self.rank_at = np.full(len(data), NO_MERGE, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, len(data), _SLICE_POSITIONS):
            self._list(np.arange(start, min(start + _SLICE_POSITIONS, len(data))))

    def merge_all(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self.active_ranks:
            self._merge(heapq.heappop(self.active_ranks))
        token_positions = np.flatnonzero(self.tokens != _NONE)
        offsets = token_positions.searchsorted(self.bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.tokens[token_positions])

    def _merge(self, rank: int) -> None:
        left = np.concatenate(self.positions.pop(rank), dtype=np.intp)
        left = left[self.rank_at[left] == rank]
        if not len(left):
            return
        if self.tokens[left[0]] == self.tokens[self.after[left[0]]]:
            left = self._without_overlaps(np.sort(left))
        right = self.after[left]
        following = self.after[right]
        self.tokens[left], self.tokens[right] = self.vocabulary.merged_ids[rank], _NONE
        self.after[left] = following
        self.before[following[following != _NONE]] = left[following != _NONE]
        preceding = self.before[left]
        # Skip neighbours merged in this same step, as they are already in ``left``.
        preceding = preceding[(preceding != _NONE) & (self.rank_at[preceding] != rank)]
        self.rank_at[left] = self.rank_at[right] = NO_MERGE
        self._list(np.concatenate((preceding, left)))

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical tokens, starting from the left."""
        run_starts, run_lengths = run_starts_and_lengths(
            np.append(True, self.after[left[:-1]] != left[1:])
        )
        return left[(np.arange(len(left)) - run_starts.repeat(run_lengths)) % 2 == 0]

    def _list(self, left: np.ndarray) -> None:
        """Index the pairs starting at the given positions by merge rank."""
        left = left[self.after[left] != _NONE]
        ranks = self.vocabulary.ranks(self.tokens[left], self.tokens[self.after[left]])
        self.rank_at[left] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | left)[ranks != NO_MERGE])
        ranks = entries >> 32
        left = entries.astype(np.int32)
        run_starts, run_lengths = run_starts_and_lengths(run_start_mask(ranks))
        for rank, start, length in zip(
            ranks[run_starts].tolist(), run_starts.tolist(), run_lengths.tolist()
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(left[start : start + length])
