"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

The n keys are hashed into n buckets. A bucket with multiple keys stores a seed that maps them all to
free slots; a bucket with a single key stores its slot directly, encoded as a negative number.
"""

import numpy as np

from closecall.llm.pieces import mix64


def _compute_displaced_slots(
    key_hashes: np.ndarray, seeds: np.ndarray, size: int
) -> np.ndarray:
    return (mix64(key_hashes + seeds.astype(np.uint64)) % size).astype(np.int64)


def build_displacements(key_hashes: np.ndarray) -> np.ndarray:
    """Build the table that ``lookup_slots`` uses to map n distinct 64-bit hashes to unique slots 0 to n - 1."""
    size = len(key_hashes)
    if not size or len(np.unique(key_hashes)) < size:
        raise ValueError(
            "A perfect hash needs at least one key, and no two with the same hash"
        )
    buckets = (key_hashes % size).astype(np.int64)
    bucket_sizes = np.bincount(buckets)[buckets]
    table = np.zeros(size, np.int32)
    occupied = np.zeros(size, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            table[buckets[pending]] += 1
            slots = _compute_displaced_slots(
                key_hashes[pending], table[buckets[pending]], size
            )
            has_collision = occupied[slots] | (np.bincount(slots)[slots] > 1)
            needs_retry = np.isin(buckets[pending], buckets[pending[has_collision]])
            occupied[slots[~needs_retry]] = True
            pending = pending[needs_retry]
    table[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
    return table


def lookup_slots(key_hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return each key's slot. Unknown keys also map to a slot, so the caller must verify the stored key."""
    entries = table[key_hashes % len(table)]
    return np.where(
        entries < 0, ~entries, _compute_displaced_slots(key_hashes, entries, len(table))
    )
