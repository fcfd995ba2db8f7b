"""Find duplicate fixed-width byte windows within a batch of text segments."""

from __future__ import annotations

import numpy as np

from cropledger.llm.arrays import concat_ranges, run_start_mask, run_starts_and_lengths
from cropledger.llm.suffix_array import build_suffix_array
from cropledger.llm.words import HASH_MULTIPLIER

WORD_BYTES = 8

# The low bits of each hash are replaced with its position in the batch.
_POSITION_MASK = np.uint64(2**24 - 1)


def find_window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and segment index of each window that fits within one segment."""
    window_counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], window_counts), np.repeat(
        np.arange(len(window_counts)), window_counts
    )


def find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, width: int, anchor_width: int
) -> dict[str, np.ndarray]:
    """Find the runs of consecutive windows that share an anchor.

    A window's anchor is its minimizer: the minimum hash over its ``anchor_width``-byte substrings.
    Identical windows therefore have the same anchor. ``places`` counts the positions in the run
    at which the anchor was selected. Two identical windows cannot take their anchor from the same
    position.
    """
    hashes = _hash_byte_windows(data, anchor_width)
    packed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    starts, segment_ids = find_window_starts(bounds, width)
    minimizers = _sliding_minimum(packed_hashes, width - anchor_width + 1)[starts]
    run_starts, window_counts = run_starts_and_lengths(run_start_mask(minimizers))
    anchors = hashes[(minimizers[run_starts] & _POSITION_MASK).astype(np.intp)]
    segment_ids = segment_ids[run_starts]
    merged_starts, position_counts = run_starts_and_lengths(
        run_start_mask(anchors) | run_start_mask(segment_ids)
    )
    return {
        "anchor": anchors[merged_starts].view(np.int64),
        "stretch": segment_ids[merged_starts],
        "offset": starts[run_starts[merged_starts]]
        - bounds[segment_ids[merged_starts]],
        "windows": np.add.reduceat(window_counts, merged_starts),
        "places": position_counts,
    }


def has_earlier_duplicate(
    data: np.ndarray, starts: np.ndarray, ordinals: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows at ``starts`` that have a duplicate with a lower ordinal.

    Relies on identical windows being adjacent in the suffix array.
    """
    offset_to_window = np.full(len(data), -1, np.int32)
    offset_to_window[starts] = np.arange(len(starts), dtype=np.int32)
    sort_order = offset_to_window[build_suffix_array(data)]
    sort_order = sort_order[sort_order >= 0]
    run_starts, run_lengths = run_starts_and_lengths(
        ~_equal_to_previous(data, starts[sort_order], width)
    )
    ordinals = ordinals[sort_order]
    is_duplicate = np.empty(len(starts), bool)
    is_duplicate[sort_order] = ordinals > np.minimum.reduceat(
        ordinals, run_starts
    ).repeat(run_lengths)
    return is_duplicate


def _equal_to_previous(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    words = _as_uint64_view(data)
    is_equal = np.arange(len(starts)) > 0
    for offset in _word_offsets(width):
        window_words = words[offset:][starts]
        is_equal[1:] &= window_words[1:] == window_words[:-1]
    return is_equal


def _hash_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of every complete ``width``-byte sliding window."""
    words = _as_uint64_view(data) * HASH_MULTIPLIER
    words ^= words >> np.uint64(32)
    hashes = np.zeros(max(0, len(data) - width + 1), np.uint64)
    for offset in _word_offsets(width):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _as_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a uint64."""
    return np.ndarray(max(0, len(data) - WORD_BYTES + 1), "<u8", data, strides=(1,))


def _word_offsets(width: int) -> list[int]:
    return [*range(0, width - WORD_BYTES, WORD_BYTES), width - WORD_BYTES]
