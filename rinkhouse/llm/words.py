"""Vectorised 64-bit word hashes, n-gram hashes and sliding-window minima for batches of texts, using NumPy."""

from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_SPACE = 0x20
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 32


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps each separator to a space."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = _SPACE
    return bytes(table)


WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class TokenizedTexts:
    """The flattened words of a batch of UTF-8 texts: text `i` spans word indices [`first[i]`, `first[i + 1]`)."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self._joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self._joined, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2].copy()
        self.first = np.searchsorted(
            self._starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.first)
        self.hashes = self._hash_words()

    def spelled(self, start: int, end: int) -> list[bytes]:
        """Return the words with indices in [`start`, `end`)."""
        return (
            self._joined[self._starts[start] : self._ends[end - 1]].split()
            if start < end
            else []
        )

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))

    def _hash_words(self) -> np.ndarray:
        blocks = sliding_uint64_view(self._joined)
        starts = self._starts
        lengths = self._ends - self._starts
        hashes = (
            _mix(blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            bytes_left = lengths[pending] - offset
            hashes[pending] = _mix(
                hashes[pending]
                ^ (
                    blocks[starts[pending] + offset]
                    & _LOW_BYTES[np.minimum(bytes_left, 8)]
                )
            )
            pending = pending[bytes_left > 8]
        for word_idx in pending.tolist():
            hashes[word_idx] = xxh3_64_intdigest(
                self._joined[starts[word_idx] : self._ends[word_idx]]
            )
        return hashes


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash for each n-gram of `size` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = np.full(count, size, np.uint64)
    for offset in range(size):
        ngrams *= GOLDEN_RATIO
        ngrams += hashes[offset : offset + count]
    return _mix(ngrams)


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each window, comparing the upper 32 bits and taking the first on ties.

    The result depends only on the window's contents, so identical windows select the same relative position.
    """
    if len(hashes) < window_size:
        return np.empty(0, np.int64)
    minima = hashes & ~_LOW_BYTES[4]
    minima |= np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _LOW_BYTES[4]).view(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
