"""A cuckoo filter (Fan et al., CoNEXT 2014) over SHA-256 digests that also stores its keys."""

from __future__ import annotations

import random
from array import array
from collections.abc import Iterator

DIGEST_BYTES = 32
SLOTS_PER_BUCKET = 4

# The table is considered full once an insert has evicted this many entries.
_MAX_EVICTIONS = 100
_EMPTY_SLOT = 0


class CuckooFilter:
    """The digests of one shard, each with its row count.

    Each digest has a 16-bit fingerprint in one of two buckets. Membership tests (``in``) use only
    the fingerprints, with no false negatives and a false positive rate of about 1 in 10,000. The
    full digests are stored in a parallel array. They are used to rule out false positives on
    insert and delete, and to rebuild the table at twice the size when it overflows.
    """

    def __init__(self, num_buckets: int = 16):
        self._clear(num_buckets)

    @classmethod
    def restored(
        cls, fingerprints: bytes, digests: bytes = b"", rows: bytes = b""
    ) -> CuckooFilter:
        """Deserialize the output of ``stored``. Fingerprints alone support only membership tests."""
        cuckoo = cls()
        cuckoo.fingerprints, cuckoo.rows = array("H", fingerprints), array("q", rows)
        cuckoo.digests = bytearray(digests)
        return cuckoo

    def stored(self) -> dict[str, bytes]:
        """Serialize the filter as three byte strings."""
        return {
            name: bytes(getattr(self, name))
            for name in ("fingerprints", "digests", "rows")
        }

    @property
    def buckets(self) -> int:
        return len(self.fingerprints) // SLOTS_PER_BUCKET

    def __contains__(self, digest: bytes) -> bool:
        return bool(self._hits(digest))

    def items(self) -> Iterator[tuple[bytes, int]]:
        """Iterate over (digest, row count) pairs."""
        occupied = (
            slot
            for slot, fingerprint in enumerate(self.fingerprints)
            if fingerprint != _EMPTY_SLOT
        )
        return ((self._digest_at(slot), self.rows[slot]) for slot in occupied)

    def insert(self, digest: bytes, rows: int = 1) -> bool:
        """Add ``rows`` to the digest's count. Return whether it was a hit, even a false positive."""
        hits = self._hits(digest)
        for slot in hits:
            if self._digest_at(slot) == digest:
                self.rows[slot] += rows
                return True
        self._place(digest, rows)
        return bool(hits)

    def delete(self, digest: bytes, rows: int = 1) -> None:
        """Subtract ``rows`` from the digest's count, removing it at zero. Ignore unknown digests."""
        for slot in self._hits(digest):
            if self._digest_at(slot) == digest:
                self.rows[slot] -= rows
                if self.rows[slot] <= 0:
                    self._write(slot, _EMPTY_SLOT, bytes(DIGEST_BYTES), 0)

    def _hits(self, digest: bytes) -> list[int]:
        fingerprint, slots = self._candidates(digest)
        return [slot for slot in slots if self.fingerprints[slot] == fingerprint]

    def _candidates(self, digest: bytes) -> tuple[int, list[int]]:
        """Return the digest's fingerprint and the slots of its two candidate buckets."""
        fingerprint = int.from_bytes(digest[:2], "big") or 1
        bucket = int.from_bytes(digest[2:10], "big") % self.buckets
        return fingerprint, [
            *_bucket_slots(bucket),
            *_bucket_slots(self._other(bucket, fingerprint)),
        ]

    def _other(self, bucket: int, fingerprint: int) -> int:
        """Return the alternate of either bucket. The XOR mask is odd, so the two always differ."""
        return (bucket ^ (fingerprint * 0x5BD1E995 | 1)) % self.buckets

    def _place(self, digest: bytes, rows: int) -> None:
        fingerprint, slots = self._candidates(digest)
        for _ in range(_MAX_EVICTIONS):
            for slot in slots:
                if self.fingerprints[slot] == _EMPTY_SLOT:
                    self._write(slot, fingerprint, digest, rows)
                    return
            slot = self._chance.choice(slots)
            evicted = self.fingerprints[slot], self._digest_at(slot), self.rows[slot]
            self._write(slot, fingerprint, digest, rows)
            fingerprint, digest, rows = evicted
            slots = _bucket_slots(self._other(slot // SLOTS_PER_BUCKET, fingerprint))
        entries = [*self.items(), (digest, rows)]
        self._clear(2 * self.buckets)
        for entry in entries:
            self._place(*entry)

    def _clear(self, num_buckets: int) -> None:
        if num_buckets < 2 or num_buckets.bit_count() != 1:
            raise ValueError(
                "the number of buckets must be a power of two, and at least 2"
            )
        num_slots = num_buckets * SLOTS_PER_BUCKET
        self.fingerprints, self.rows = (
            array("H", [_EMPTY_SLOT]) * num_slots,
            array("q", [0]) * num_slots,
        )
        self.digests = bytearray(DIGEST_BYTES * num_slots)
        self._chance = random.Random(num_buckets)

    def _digest_at(self, slot: int) -> bytes:
        return bytes(self.digests[slot * DIGEST_BYTES : (slot + 1) * DIGEST_BYTES])

    def _write(self, slot: int, fingerprint: int, digest: bytes, rows: int) -> None:
        self.fingerprints[slot], self.rows[slot] = fingerprint, rows
        self.digests[slot * DIGEST_BYTES : (slot + 1) * DIGEST_BYTES] = digest


def _bucket_slots(bucket: int) -> range:
    return range(bucket * SLOTS_PER_BUCKET, (bucket + 1) * SLOTS_PER_BUCKET)
