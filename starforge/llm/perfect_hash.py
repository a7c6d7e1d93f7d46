"""Minimal perfect hashing using the hash-and-displace algorithm.

See Belazzougui et al., "Hash, displace, and compress" (2009). The n keys are hashed into n
buckets, and each bucket stores one pilot value. A non-negative pilot is the seed that hashes the
bucket's keys to free slots. Single-key buckets need no search: their negative pilot directly
encodes one of the remaining slots.
"""

import numpy as np

PILOT_TYPE = np.dtype("<i4")

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _hash_to_range(keys: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    hashes = keys.astype(np.uint64) + seeds.astype(np.uint64) * _INCREMENT
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _MULTIPLIERS[1]
    return ((hashes ^ (hashes >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def compute_buckets(keys: np.ndarray, size: int) -> np.ndarray:
    """Return each 64-bit key's bucket (pilot index) in a hash function over ``size`` keys."""
    return _hash_to_range(keys, np.zeros(1, np.int64), size)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys collide with known ones."""
    return np.where(pilots < 0, ~pilots, _hash_to_range(keys, pilots + 1, size))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map n distinct ``keys`` to slots 0 to n - 1 without collisions."""
    size = len(keys)
    if len(np.unique(keys)) < size:
        raise ValueError("the keys of a perfect hash function must be distinct")
    buckets = compute_buckets(keys, size)
    bucket_sizes = np.bincount(buckets, minlength=size)[buckets]
    pilots = np.zeros(size, PILOT_TYPE)
    occupied = np.zeros(size, bool)
    # Place the largest buckets first, vectorizing the pilot search across buckets of equal size.
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        pending = pending[np.argsort(buckets[pending])].reshape(-1, bucket_size)
        while len(pending):
            slots = compute_slots(keys[pending], pilots[buckets[pending]], size)
            _, inverse, counts = np.unique(
                slots.ravel(), return_inverse=True, return_counts=True
            )
            no_collision = ~(
                occupied[slots] | (counts[inverse].reshape(slots.shape) > 1)
            ).any(axis=1)
            occupied[slots[no_collision]] = True
            pending = pending[~no_collision]
            pilots[buckets[pending[:, 0]]] += 1
    pilots[np.sort(buckets[bucket_sizes == 1])] = ~np.flatnonzero(~occupied)
    return pilots
