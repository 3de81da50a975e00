"""Sorted suffix runs: front coding for the shuffle, and a merge that reuses longest common prefix (LCP) lengths.

Both follow Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

# Sort key (the bytes from the position on), left context (the preceding bytes, reversed), document id, position.
Suffix = tuple[bytes, bytes, int, int]
# Suffixes in ascending order, each paired with the length of its LCP with the previous suffix.
Run = Iterator[tuple[int, Suffix]]

_NUMBERS_PER_SUFFIX = 5
_EXHAUSTED = (-1, None)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of two byte strings, assuming their first `known` bytes match."""
    end = min(len(a), len(b))
    a, b = a[known:end], b[known:end]
    return (
        end
        if a == b
        else end - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8
    )


def encode_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code and compress sorted suffixes, omitting the prefix each key shares with the previous one."""
    keys, left_contexts, doc_ids, positions = zip(*suffixes)
    lcps = [0, *(common_prefix(a, b) for a, b in pairwise(keys))]
    tails = [key[lcp:] for key, lcp in zip(keys, lcps)]
    header = np.array(
        [
            len(keys),
            *lcps,
            *map(len, tails),
            *map(len, left_contexts),
            *doc_ids,
            *positions,
        ],
        "<i8",
    )
    return zstandard.compress(b"".join([header.tobytes(), *tails, *left_contexts]), 1)


def decode_run(encoded: bytes) -> Run:
    """Decode a front-coded run. LCP lengths are stored in the encoding, so they don't need recomputing."""
    data = zstandard.decompress(encoded)
    count = int.from_bytes(data[:8], "little")
    header = np.frombuffer(data, "<i8", _NUMBERS_PER_SUFFIX * count, 8).reshape(
        _NUMBERS_PER_SUFFIX, count
    )
    key, tail_offset = b"", 8 + header.nbytes
    context_offset = tail_offset + int(header[1].sum())
    for lcp, tail_length, context_length, doc_id, position in zip(*header.tolist()):
        key = key[:lcp] + data[tail_offset : tail_offset + tail_length]
        yield lcp, (
            key,
            data[context_offset : context_offset + context_length],
            doc_id,
            position,
        )
        tail_offset += tail_length
        context_offset += context_length


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge sorted runs with an LCP-aware loser tree, where each entry stores its LCP with the suffix it lost to.

    The losers on a winner's path, and the next suffix in its run, all store their LCP with that winner. Of any two,
    the one with the longer LCP sorts first, so most comparisons don't read any bytes. If the LCPs are equal, the
    byte comparison starts after that prefix.
    """
    if not runs:
        return
    num_leaves = len(runs)
    lcps, heads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))

    def compare_heads(a: int, b: int) -> tuple[int, int]:
        if lcps[a] != lcps[b] or heads[a] is None:
            return (a, b) if lcps[a] > lcps[b] else (b, a)
        key_a, key_b = heads[a][0], heads[b][0]
        lcp = common_prefix(key_a, key_b, lcps[a])
        winner, loser = (
            (b, a) if key_a[lcp : lcp + 1] > key_b[lcp : lcp + 1] else (a, b)
        )
        lcps[loser] = lcp
        return winner, loser

    winners = [0] * num_leaves + list(range(num_leaves))
    losers = [0] * num_leaves
    for node in range(num_leaves - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], _EXHAUSTED)
        node = (num_leaves + winner) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
