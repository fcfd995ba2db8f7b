"""Vectorized text metrics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from cropledger.llm.arrays import lengths_to_offsets, concat_ranges

# Words count as repeated if they are in an n-gram of this size that occurs twice or more in a text.
REPEAT_WINDOW = 8

# Matches are counted per word and summed per text.
_WORD_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_letter_words": r"\pL.*",
    "n_capitals": r"\p{Lu}",
    "n_garbled": r"[\p{Cc}\x{FFFD}]",
}

MEASURES = (
    "n_words",
    "word_chars",
    *_WORD_PATTERNS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``MEASURES`` for each text. Words are split on ASCII whitespace."""
    texts = texts.fill_null("")
    words, word_offsets = _encode_non_blank(pc.ascii_split_whitespace(texts))
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy()
    per_word = {
        name: pc.count_substring_regex(vocabulary, pattern)
        for name, pattern in _WORD_PATTERNS.items()
    }
    per_word["word_chars"] = pc.utf8_length(vocabulary)
    lines, line_offsets = _encode_non_blank(pc.split_pattern(texts, "\n"))
    return {
        **{
            name: _segment_sums(counts.to_numpy()[word_ids], word_offsets)
            for name, counts in per_word.items()
        },
        "n_words": np.diff(word_offsets),
        "n_repeat_words": _segment_sums(
            _repeated_window_mask(word_ids, word_offsets), word_offsets
        ),
        "n_lines": np.diff(line_offsets),
        "n_dup_lines": _segment_sums(
            _duplicate_mask(lines.indices.to_numpy(), line_offsets), line_offsets
        ),
    }


def _encode_non_blank(parts: pa.ListArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Dictionary-encode the non-blank parts and return them with each text's offsets."""
    flat = parts.flatten()
    is_non_blank = pc.and_not(pc.not_equal(flat, ""), pc.ascii_is_space(flat))
    prefix_counts = lengths_to_offsets(is_non_blank.to_numpy(zero_copy_only=False))
    return (
        flat.filter(is_non_blank).dictionary_encode(),
        prefix_counts[parts.offsets.to_numpy()],
    )


def _duplicate_mask(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    _, codes = _window_codes(ids, offsets, 1)
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _repeated_window_mask(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts, codes = _window_codes(ids, offsets, REPEAT_WINDOW)
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    mask = np.zeros(len(ids), bool)
    for i in range(REPEAT_WINDOW):
        mask[repeated_starts + i] = True
    return mask


def _window_codes(
    ids: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and dictionary code of each sliding window.

    Codes are assigned in first-seen order. Equal windows within the same text share a code.
    """
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], window_counts)
    if not len(starts):
        return starts, starts
    keys = np.empty((len(starts), width + 1), np.int32)
    keys[:, 0] = np.repeat(np.arange(len(window_counts)), window_counts)
    keys[:, 1:] = sliding_window_view(ids, width)[starts]
    packed = pa.Array.from_buffers(
        pa.binary(keys[0].nbytes), len(keys), [None, pa.py_buffer(keys)]
    )
    return starts, packed.dictionary_encode().indices.to_numpy()


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])
