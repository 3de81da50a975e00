"""Vectorized XXH64 hashing of integers, for random sampling that is reproducible across tasks.

Values and seeds follow NumPy broadcasting rules. Results match SQL's `xxhash64` bit for bit, but are unsigned.
"""

import numpy as np

_PRIME_1, _PRIME_2, _PRIME_3, _PRIME_4, _PRIME_5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def hash_int(values: np.ndarray, seeds: np.ndarray | int = 42) -> np.ndarray:
    """Return the XXH64 hashes of 32-bit integers."""
    state = (_to_uint64(seeds) + _PRIME_5 + 4) ^ (
        (_to_uint64(values) & 0xFFFFFFFF) * _PRIME_1
    )
    return _avalanche(_rotate_left(state, 23) * _PRIME_2 + _PRIME_3)


def hash_long(values: np.ndarray, seeds: np.ndarray | int = 42) -> np.ndarray:
    """Return the XXH64 hashes of 64-bit integers."""
    state = (_to_uint64(seeds) + _PRIME_5 + 8) ^ (
        _rotate_left(_to_uint64(values) * _PRIME_2, 31) * _PRIME_1
    )
    return _avalanche(_rotate_left(state, 27) * _PRIME_1 + _PRIME_4)


def _to_uint64(values: np.ndarray | int) -> np.ndarray:
    return np.atleast_1d(values).astype(np.uint64)


def _rotate_left(state: np.ndarray, bits: int) -> np.ndarray:
    return (state << bits) | (state >> (64 - bits))


def _avalanche(state: np.ndarray) -> np.ndarray:
    state = (state ^ (state >> 33)) * _PRIME_2
    state = (state ^ (state >> 29)) * _PRIME_3
    return state ^ (state >> 32)
