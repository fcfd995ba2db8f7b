"""Split a batch of texts into pre-tokens, the units within which byte-level BPE applies merges.

A pre-token is a run of letters, digits or other symbols with an optional leading space; a run of
whitespace; an English contraction; or one of the tokenizer's added tokens.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from cropledger.llm.arrays import run_start_mask

# Suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
_char_class_cache = np.full(0x110000, _UNKNOWN, np.uint8)


def find_pretoken_bounds(
    data: np.ndarray, offsets: np.ndarray, added_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the pre-token boundaries of the UTF-8 texts in ``data``, delimited by ``offsets``."""
    raw_bytes = data.tobytes()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    added_spans = _find_token_spans(added_tokens, raw_bytes, offsets)
    for start, end in added_spans:
        is_boundary[start] = is_boundary[end] = True

    is_char_start = np.append(data & 0xC0 != 0x80, True)
    code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), "<u4")
    is_boundary[is_char_start] = _word_start_mask(
        code_points, is_boundary[is_char_start]
    )
    for start, end in added_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _find_token_spans(
    tokens: Collection[bytes], raw_bytes: bytes, offsets: np.ndarray
) -> list[tuple[int, int]]:
    """Return the byte spans of ``tokens`` within each text, using leftmost-longest matching."""
    if not any(token in raw_bytes for token in tokens):
        return []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    return [
        match.span()
        for text_span in pairwise(offsets)
        for match in pattern.finditer(raw_bytes, *text_span)
    ]


def _word_start_mask(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Flag code points that start a pre-token. Like ``is_text_start``, the mask has an end sentinel."""
    char_classes = _classify_code_points(code_points)
    is_start = np.append(run_start_mask(char_classes), True) | is_text_start

    # Split the last whitespace character before a word off its run. A plain space prefixes the word.
    is_whitespace = char_classes == _SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + len(suffix) + 1] = True
    return is_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Which characters count as letters depends on the Unicode version, which may differ between
    Python and the tokenizers library. Classes therefore come from the library and are cached per
    process.
    """
    char_classes = _char_class_cache[code_points]
    if char_classes.all():
        return char_classes
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(code_points[char_classes == _UNKNOWN]).tolist():
        matches = (
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(pre_tokenize(example + chr(code_point))) == 1
        )
        _char_class_cache[code_point] = next(matches, _SPACE)
    return _char_class_cache[code_points]
