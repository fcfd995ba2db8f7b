"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.errors import InputError
from cropledger.llm.batches import to_bytes_and_offsets, map_partitions
from cropledger.sources.scratch import materialize_with_metrics

# The model stores one weight per language and bucket, so these limits cap its size at 64 MB.
BUCKET_BITS = 16
MAX_LANGUAGES = 256

UNDETERMINED = "und"

# Each byte appears in three trigrams, so the summed log-likelihoods triple-count the evidence.
_OVERLAP = 3
_PSEUDO_COUNT = 0.5


def language_code(tag: Column | str) -> Column:
    """Extract the lowercase language code from a tag like ``de-AT``; null if there is none."""
    code = F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?:[-_]|\s*$)", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the trigram hash buckets, with one row per language."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Fit the model by counting trigrams in the full ``text`` of each row that has a ``lang``.

        If there is no labelled text, the model has the single language ``und``.
        """
        labelled = docs.select(language_code("lang").alias("lang"), "text").dropna()
        partial_counts = map_partitions(
            labelled, _count_trigrams, "lang string, bucket int, times bigint"
        )
        totals, metrics = materialize_with_metrics(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("times").alias("times")),
            languages=F.collect_set("lang"),
        )
        languages = sorted(metrics["languages"]) or [UNDETERMINED]
        if len(languages) > MAX_LANGUAGES:
            raise InputError(
                f"{len(languages)} languages are more than {MAX_LANGUAGES}"
            )
        totals = totals.toArrow()
        lang_indices = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
        counts = np.full((len(languages), 2**BUCKET_BITS), _PSEUDO_COUNT)
        counts[lang_indices, totals["bucket"].to_numpy()] += totals["times"].to_numpy()
        return cls(
            languages,
            np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
        )

    def log_likelihoods(self, texts: pa.Array) -> list[list[float] | None]:
        """Return each text's per-language log-likelihoods, relative to its most likely language.

        A text without letters yields None.
        """
        buckets, starts = _hash_trigrams(texts)
        sums = [
            np.add.reduceat(np.append(row, 0).take(buckets), starts)
            for row in self.weights
        ]
        relative = (sums - np.max(sums, axis=0)).T / _OVERLAP
        has_letters = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return [
            row if is_valid else None
            for row, is_valid in zip(relative.tolist(), has_letters)
        ]


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram hash bucket at each byte position, and each text's start offset.

    Texts are lowercased and padded with a space on both sides. Trigrams that would cross into the
    next text get a sentinel bucket, one past the last.
    """
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    lowered = pc.utf8_lower(texts.fill_null(""))
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(space, lowered, space, empty)
    )
    trigrams = data.astype(np.uint32)
    trigrams[:-2] = trigrams[:-2] << 16 | trigrams[1:-1] << 8 | trigrams[2:]
    buckets = (trigrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS).astype(np.intp)
    buckets[offsets[1:] - 1] = buckets[offsets[1:] - 2] = 2**BUCKET_BITS
    return buckets, offsets[:-1]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    totals = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            buckets, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            totals[language] += np.bincount(buckets)[:-1]
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield {
            "lang": pa.repeat(language, len(nonzero)),
            "bucket": nonzero,
            "times": counts[nonzero],
        }
