"""Load a byte-level BPE vocabulary from a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from cropledger.errors import InputError, MissingInputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

NO_MERGE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and merge rules stored as arrays. The size depends only on the tokenizer."""

    spellings: pa.Array
    byte_ids: np.ndarray
    added: dict[bytes, int]
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray
    merged_ids: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_MERGE`` if it has none."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self.sorted_pairs.searchsorted(pairs)
        return np.where(
            self.sorted_pairs[indices] == pairs, self.sorted_ranks[indices], NO_MERGE
        )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to the 50k tokenizer in ``TOKENIZER_DIR``.

    Only the driver needs the file. Its truncation and padding settings are ignored.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise MissingInputError(
            f"name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return _load(
        Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE))
    )


@lru_cache(maxsize=4)
def _load(path: Path) -> Vocabulary:
    tokenizer = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(tokenizer):
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
    token_to_id = tokenizer["model"]["vocab"]
    byte_decoder = _build_byte_decoder()
    added_tokens = {
        token["content"].encode(): token["id"] for token in tokenizer["added_tokens"]
    }
    id_to_bytes = {
        token_id: bytes(byte_decoder[char] for char in token)
        for token, token_id in token_to_id.items()
    }
    id_to_bytes.update({token_id: token for token, token_id in added_tokens.items()})

    raw_merges = tokenizer["model"]["merges"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge for merge in raw_merges
    ]
    # Append a sentinel larger than any real pair so that searchsorted always returns a valid index.
    pairs = np.array(
        [
            *(token_to_id[left] << 32 | token_to_id[right] for left, right in merges),
            2**63 - 1,
        ]
    )
    ranks = np.argsort(pairs).astype(np.int32)
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    return Vocabulary(
        spellings=pa.array(token_bytes, pa.large_binary()),
        byte_ids=np.array(
            [token_to_id[char] for char in sorted(byte_decoder, key=byte_decoder.get)],
            np.int32,
        ),
        added=added_tokens,
        sorted_pairs=pairs[ranks],
        sorted_ranks=ranks,
        merged_ids=np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        ),
    )


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer["normalizer"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(flag)
            for token in tokenizer["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map each token character to its byte. Non-printable bytes use code points from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    remapped = {chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped
