"""Task-local stage of the Jaccard similarity join: pivot selection, Voronoi partitioning and boundary windows.

Jaccard distance is a metric, so Quickjoin's recursive partitioning (Jacox and Samet, 2008) never misses a pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

NUM_PIVOTS = 16
# Split a region only if at most this fraction of its candidate pairs remains afterwards.
MAX_SPLIT_RATIO = 0.8

_LEAF_SIZE = 8
_EPSILON = 1e-9


@dataclass
class Region:
    """A partition of candidate shingle sets, responsible only for pairs that include a host (a set it owns).

    `shingles` may omit shingles unique to one set; `sizes` holds the full set sizes.
    """

    sizes: np.ndarray
    hosts: np.ndarray
    shingles: pa.ListArray
    threshold: Fraction

    def __len__(self) -> int:
        return len(self.sizes)

    @property
    def radius(self) -> float:
        return float(1 - self.threshold) + _EPSILON

    def compare(self, set_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's Jaccard distance to set `set_idx`, and a match mask computed in exact arithmetic."""
        set_indices, diff_codes, diff_counts, n_shingles = self._departures
        in_query = np.zeros(n_shingles, bool)
        in_query[diff_codes[set_indices == set_idx]] = True
        sym_diff = (
            diff_counts
            + diff_counts[set_idx]
            - 2 * np.bincount(set_indices[in_query[diff_codes]], minlength=len(self))
        )
        sym_diff[set_idx] = 0
        union = (self.sizes + self.sizes[set_idx] + sym_diff) // 2
        is_match = (
            union - sym_diff
        ) * self.threshold.denominator >= union * self.threshold.numerator
        return sym_diff / union, is_match

    @cached_property
    def _departures(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Encode each set compactly as its symmetric difference from the majority set, preserving pairwise diffs."""
        dict_encoded = self.shingles.flatten().dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        set_indices = np.repeat(
            np.arange(len(self), dtype=np.int32),
            self.shingles.value_lengths().to_numpy(),
        )
        is_majority = 2 * np.bincount(codes) > len(self)
        majority_mask = is_majority[codes]
        rank = np.cumsum(is_majority) - 1
        is_missing = np.ones((len(self), is_majority.sum()), bool)
        is_missing[set_indices[majority_mask], rank[codes[majority_mask]]] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        diff_counts = self.sizes - is_missing.shape[1] + 2 * is_missing.sum(axis=1)
        diff_codes = np.concatenate(
            [codes[~majority_mask], np.flatnonzero(is_majority)[missing_cols]]
        )
        return (
            np.concatenate([set_indices[~majority_mask], missing_rows]),
            diff_codes,
            diff_counts,
            len(is_majority),
        )

    def cells(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select pivots from `candidates`; return each set's nearest pivot and a membership mask for each cell.

        By the triangle inequality, a set with a match in another cell is at most twice the radius further from that
        cell's pivot than from its own. Such sets are replicated to that cell as non-hosts; a pair of hosts only needs
        replicating in one direction. Pivots are selected farthest-first while they lie outside each other's windows.
        """
        distances = [self.compare(candidates[0])[0]]
        min_distances = distances[0]
        while (
            len(distances) < NUM_PIVOTS
            and min_distances[candidates].max() > 2 * self.radius
        ):
            distances.append(
                self.compare(candidates[min_distances[candidates].argmax()])[0]
            )
            min_distances = np.minimum(min_distances, distances[-1])
        nearest_pivot = np.argmin(distances, axis=0)
        in_window = distances - min_distances <= 2 * self.radius
        return nearest_pivot, in_window & (
            ~self.hosts | (np.arange(len(distances))[:, None] <= nearest_pivot)
        )

    def leaves(self) -> Iterator[tuple[np.ndarray, "Region"]]:
        """Partition recursively while that saves comparisons, yielding (member indices, region) for each leaf."""
        if len(self) < 2 or not self.hosts.any():
            return
        if len(self) > _LEAF_SIZE:
            nearest_pivot, cell_masks = self.cells(np.flatnonzero(self.hosts))
            n_pairs = np.bincount(
                nearest_pivot[self.hosts], minlength=len(cell_masks)
            ) @ cell_masks.sum(axis=1)
            if n_pairs <= MAX_SPLIT_RATIO * self.hosts.sum() * len(self):
                for cell_idx, members in enumerate(map(np.flatnonzero, cell_masks)):
                    hosts = (self.hosts & (nearest_pivot == cell_idx))[members]
                    cell = Region(
                        self.sizes[members],
                        hosts,
                        self.shingles.take(members),
                        self.threshold,
                    )
                    yield from (
                        (members[local_indices], leaf)
                        for local_indices, leaf in cell.leaves()
                    )
                return
        yield np.arange(len(self)), self

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (host, matching sets, similarities) batches, covering each pair that includes a host exactly once."""
        for members, leaf in self.leaves():
            for host in np.flatnonzero(leaf.hosts):
                distances, is_match = leaf.compare(host)
                is_match &= ~leaf.hosts | (members > members[host])
                yield members[host], members[is_match], 1 - distances[is_match]

    def components(self) -> np.ndarray:
        """Label each set with its connected component in the `links` graph, without enumerating every edge."""
        labels = np.arange(len(self))
        for members, leaf in self.leaves():
            leaf_labels = leaf._sweep()
            for label in np.flatnonzero(np.bincount(leaf_labels) > 1):
                _merge_components(labels, members[leaf_labels == label])
        return labels

    def _sweep(self) -> np.ndarray:
        """Label components using one pivot, skipping hosts with no unconnected set at a similar pivot distance."""
        labels = np.arange(len(self))
        hosts = np.flatnonzero(self.hosts)
        pivot_dist, is_match = self.compare(hosts[0])
        _merge_components(labels, is_match)
        unvisited = np.arange(len(self)) != hosts[0]
        for host in hosts[1:][np.argsort(-pivot_dist[hosts[1:]])]:
            unvisited[host] = False
            if (
                unvisited
                & (labels != labels[host])
                & (abs(pivot_dist - pivot_dist[host]) <= self.radius)
            ).any():
                _merge_components(labels, self.compare(host)[1])
        return labels


def _merge_components(labels: np.ndarray, members: np.ndarray) -> None:
    merge_mask = np.zeros(len(labels), bool)
    merge_mask[labels[members]] = True
    labels[merge_mask[labels]] = merge_mask.argmax()
