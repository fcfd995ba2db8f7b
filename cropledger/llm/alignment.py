"""Longest common subsequence (LCS) in linear space, using Hirschberg's algorithm (CACM 1975)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending indices in ``left`` of a longest common subsequence with ``right``."""
    common = set(left).intersection(right)
    indices = [i for i, value in enumerate(left) if value in common]
    left, right = [left[i] for i in indices], [
        value for value in right if value in common
    ]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    middle = _hirschberg_split(left, right) if left and right else []
    return (
        indices[:prefix_len]
        + [indices[prefix_len + i] for i in middle]
        + indices[len(indices) - suffix_len :]
    )


def _hirschberg_split(left: list[int], right: list[int]) -> list[int]:
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split = int((forward + backward[::-1]).argmax())
    second_half = lcs_indices(left[mid:], right[split:])
    return lcs_indices(left[:mid], right[:split]) + [mid + i for i in second_half]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    right_values = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum(lengths[1:], lengths[:-1] + (right_values == value))
        np.maximum.accumulate(lengths, out=lengths)
    return lengths


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1])
    return next(mismatches, min(len(left), len(right)))
