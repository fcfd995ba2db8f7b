"""Bottom-k sketches of shingle sets, and the links among a bounded number of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import accumulate

import numpy as np

from cropledger.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from cropledger.llm.words import hash_ngrams


@dataclass(frozen=True)
class SimilarityConfig:
    """When texts are linked: their sets of ``words``-word shingles overlap by ``percent``.

    A sketch retains the ``sketch_size`` least hashes of a set. ``miss_chance`` is the most likely
    that two linked texts look too different in their sketches to be compared.
    """

    words: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_chance: float = 1e-8

    @cached_property
    def least_shared(self) -> int:
        """How many of the values in a full union sketch two texts must share to be compared."""
        size, share = self.sketch_size, self.percent / 100
        chances = (
            math.comb(size, n) * share**n * (1 - share) ** (size - n)
            for n in range(size)
        )
        return max(1, sum(fewer <= self.miss_chance for fewer in accumulate(chances)))

    def links(self, shared, sizes):
        """Whether two sets with ``sizes`` elements in all, ``shared`` of them twice, are linked.

        Takes numbers or columns.
        """
        return 100 * shared >= self.percent * (sizes - shared)


class ShingleSet:
    """The shingles of a text with A-Z lower-cased. Too few words make one; no words make none."""

    def __init__(self, text: bytes, similarity: SimilarityConfig):
        self.words = text.lower().split()
        self.width = max(1, min(similarity.words, len(self.words)))
        hashes = np.sort(hash_ngrams(self.words, self.width).view(np.int64))
        self.hashes = hashes[run_start_mask(hashes)]
        self.sketch = self.hashes[: similarity.sketch_size]

    def wording(self) -> bytes:
        """A digest that texts share if they have the same words in the same order."""
        return sha256(b" ".join(self.words)).digest()

    @cached_property
    def spelled(self) -> set[tuple[bytes, ...]]:
        return set(zip(*(self.words[place:] for place in range(self.width))))

    def is_linked(self, other: ShingleSet, similarity: SimilarityConfig) -> bool:
        """Compare the full sets: quickly by their hashes, and if that passes by their words."""
        found = other.hashes.take(other.hashes.searchsorted(self.hashes), mode="clip")
        sizes = len(self.hashes) + len(other.hashes)
        return similarity.links(
            np.count_nonzero(found == self.hashes), sizes
        ) and similarity.links(
            len(self.spelled & other.spelled), len(self.spelled) + len(other.spelled)
        )


class SketchIndex:
    """Inverted lists from each retained value to its places in some non-empty sketches."""

    def __init__(self, sketches: list[np.ndarray], similarity: SimilarityConfig):
        self.similarity = similarity
        self.sizes = np.array([len(sketch) for sketch in sketches])
        self.bounds = lengths_to_offsets(self.sizes)
        self.owner = np.repeat(np.arange(len(sketches)), self.sizes)
        values = np.concatenate(sketches)
        self.places = values.argsort()
        self.values = values[self.places]

    def candidates(self, sketch: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The ``wanted`` sketches whose estimated similarity is high enough, best first.

        The estimate is the share of the union's sketch that lies in both.
        """
        first = self.values.searchsorted(sketch)
        lengths = self.values.searchsorted(sketch, "right") - first
        places = self.places[concat_ranges(first, lengths)]
        own_rank = np.arange(len(sketch))
        overlaps = np.sort(
            (places << 32 | own_rank.repeat(lengths))[wanted[self.owner[places]]]
        )
        places = overlaps >> 32
        own_rank = overlaps.astype(np.int32)
        owner = self.owner[places]
        shared = np.bincount(owner, minlength=len(self.sizes))

        size = self.similarity.sketch_size
        shared_before = np.arange(len(owner)) - lengths_to_offsets(shared)[owner]
        union_rank = own_rank + places - self.bounds[owner] - shared_before
        retained = np.bincount(owner[union_rank < size], minlength=len(self.sizes))
        union_size = np.minimum(size, len(sketch) + self.sizes - shared)
        passing = np.flatnonzero(
            retained * size >= self.similarity.least_shared * union_size
        )
        return passing[np.argsort(-retained[passing] / union_size[passing])]


def merge_similar_components(
    texts: list[bytes],
    components: np.ndarray,
    probes: np.ndarray,
    listed: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Each text's component once all links between ``probes`` and ``listed`` texts count.

    Both are indexes into ``texts``. Texts that are connected already are not compared.
    """
    components = components.copy()
    if not len(probes) or not len(listed):
        return components
    sets = [ShingleSet(text, similarity) for text in texts]
    index = SketchIndex([sets[number].sketch for number in listed], similarity)
    for probe in probes.tolist():
        wanted = components[listed] != components[probe]
        candidates = (
            listed[index.candidates(sets[probe].sketch, wanted)] if wanted.any() else []
        )
        for other in candidates:
            pair = components[probe], components[other]
            if pair[0] != pair[1] and sets[probe].is_linked(sets[other], similarity):
                components[components == max(pair)] = min(pair)
    return components
