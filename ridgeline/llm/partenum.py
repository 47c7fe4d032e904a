"""PartEnum signatures for Jaccard similarity, and exact verification of sets that share one.

From Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006. Sets are grouped into
size bands, and within a band, similar sets have a bounded Hamming distance. The feature domain is
split into enough partitions that at least one holds at most `tolerated` of the differences. Each
partition is split into `cells`, and every combination of all but `tolerated` of them produces a
signature, so two similar sets share at least one.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np

from ridgeline.llm import arrays

_MAX_SET_SIZE = 2**31

# Extra partitions beyond the required minimum. They let a set skip its most frequent signatures,
# those from boilerplate and empty cells, without missing any similar pair.
_SPARE_SHARE = 0.2
_SPARE_DIFFERENCES = 4


class PartEnum:
    """The signature scheme for one similarity threshold, interpreted as an exact decimal."""

    def __init__(self, threshold: float, cells: int = 3, tolerated: int = 1):
        if not 0 < threshold <= 1 or not 0 <= tolerated < cells:
            raise ValueError(
                "The threshold lies in (0, 1], and some cell must be compared"
            )
        self.shared, self.whole = (
            Fraction(str(threshold)).limit_denominator().as_integer_ratio()
        )
        self.cells, self.tolerated = cells, tolerated
        self.subsets = list(combinations(range(cells), cells - tolerated))
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                max(
                    (upper_bounds[-1] + 1) * self.whole // self.shared,
                    upper_bounds[-1] * 11 // 10,
                )
            )
        self.tops = np.array(upper_bounds)

    def max_differences(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets, given their summed sizes."""
        return size_sums * (self.whole - self.shared) // (self.whole + self.shared)

    def discounts(self) -> list[int]:
        """Return how much each successive shared signature lowers a partition's minimum distance.

        A partition in which two sets share no signature holds more than `tolerated` differences.
        The more signatures they share, the smaller this lower bound becomes.
        """
        subset_size = self.cells - self.tolerated

        def get_min_distance(n_shared: int) -> int:
            distances = range(self.tolerated + 2)
            return next(
                d
                for d in distances
                if math.comb(self.cells - d, subset_size) <= n_shared
            )

        return [
            a - b
            for a, b in pairwise(map(get_min_distance, range(len(self.subsets) + 1)))
        ]

    def signatures(
        self, sizes: np.ndarray, features: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each `signature` of the given sets of hashes, with its `owner`, `slot` and `slack`.

        A pair is matched in the band of its smaller set, so a set gets signatures for its own band
        (even slots) and the one below (odd slots); a slot identifies one partition. For a similar
        pair, the `discounts` of the shared signatures sum to at least `slack`.
        """
        band = np.maximum(np.searchsorted(self.tops, sizes), 1)
        max_distance = self.max_differences(sizes + sizes * self.whole // self.shared)
        prev_max_size = self.tops[band - 1]
        prev_max_distance = self.max_differences(sizes + prev_max_size) * (
            prev_max_size * self.whole >= sizes * self.shared
        )
        band_signatures = [
            self._in_band(sizes, features, band, max_distance, 0),
            self._in_band(sizes, features, band - 1, prev_max_distance, 1),
        ]
        return {
            name: np.concatenate([columns[name] for columns in band_signatures])
            for name in band_signatures[0]
        }

    def _in_band(
        self,
        sizes: np.ndarray,
        features: np.ndarray,
        band: np.ndarray,
        max_distance: np.ndarray,
        slot_parity: int,
    ) -> dict[str, np.ndarray]:
        """Return each set's signatures in `band`, for matches within Hamming distance `max_distance`."""
        max_size = self.tops[band]
        band_max_distance = self.max_differences(
            max_size + max_size * self.whole // self.shared
        )
        padded_distance = (band_max_distance * (1 + _SPARE_SHARE)).astype(
            np.int64
        ) + _SPARE_DIFFERENCES
        n_partitions = padded_distance // (self.tolerated + 1) + 1

        cell_offsets = arrays.run_offsets(n_partitions * self.cells)
        high_bits = (features >> np.uint64(33)).view(np.int64)
        cell = np.repeat(cell_offsets[:-1], sizes) + (
            high_bits * np.repeat(np.diff(cell_offsets), sizes) >> 31
        )
        cell_hashes = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(cell_hashes, cell, features)

        # A set with a maximum distance of 0 matches only exact duplicates, which are found upstream.
        needs_signature = np.repeat(max_distance > 0, n_partitions)
        cell_hashes = cell_hashes.reshape(-1, self.cells)[needs_signature].T
        set_idx = arrays.run_indices(n_partitions)[needs_signature]
        partition_idx = arrays.ranges(0, n_partitions)[needs_signature]
        seed = (band[set_idx] << 48) + partition_idx * len(self.subsets)
        signatures = [
            sum(
                (cell_hashes[cell] for cell in subset),
                arrays.splitmix64(seed + subset_idx),
            )
            for subset_idx, subset in enumerate(self.subsets)
        ]
        slack = n_partitions * (self.tolerated + 1) - max_distance
        partition_metadata = {
            "owner": set_idx,
            "slot": 2 * partition_idx + slot_parity,
            "slack": slack[set_idx],
        }
        return {
            "signature": np.column_stack(signatures).ravel(),
            **{
                name: values.astype(np.int32).repeat(len(self.subsets))
                for name, values in partition_metadata.items()
            },
        }

    def comparer(
        self, sizes: np.ndarray, features: np.ndarray
    ) -> Callable[[int], np.ndarray]:
        """Return a function that maps a set's index to a boolean mask of the sets similar to it.

        Each set is encoded as its symmetric difference from the majority features, which preserves
        all distances and is compact for near duplicates. A set's distances are then computed in one
        pass over an inverted index.
        """
        set_idx, feature_idx = _diff_from_majority(sizes, features)
        diff_sizes = np.bincount(set_idx, minlength=len(sizes))
        diffs = np.split(
            feature_idx[np.argsort(set_idx, kind="stable")], np.cumsum(diff_sizes)[:-1]
        )
        postings = set_idx[np.argsort(feature_idx)]
        posting_counts = np.bincount(feature_idx)
        posting_offsets = arrays.run_offsets(posting_counts)

        def find_similar(query_idx: int) -> np.ndarray:
            hits = postings[
                arrays.ranges(
                    posting_offsets[diffs[query_idx]], posting_counts[diffs[query_idx]]
                )
            ]
            distances = (
                diff_sizes[query_idx]
                + diff_sizes
                - 2 * np.bincount(hits, minlength=len(sizes))
            )
            return distances <= self.max_differences(sizes[query_idx] + sizes)

        return find_similar

    def components(self, sizes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Label each set with the smallest index in its connected component of similar pairs.

        Sets already connected to set 0 are skipped, as their edges are found from the other end.
        """
        find_similar = self.comparer(sizes, features)
        labels = np.arange(len(sizes))
        for set_idx in range(len(sizes)):
            if set_idx == 0 or labels[set_idx] != 0:
                merge_mask = np.zeros(len(sizes), bool)
                merge_mask[labels[find_similar(set_idx)]] = True
                labels[merge_mask[labels]] = merge_mask.argmax()
        return labels


def _diff_from_majority(
    sizes: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference from the majority features as (set, feature) indices."""
    set_idx = arrays.run_indices(sizes)
    _, feature_idx, frequencies = np.unique(
        features, return_inverse=True, return_counts=True
    )
    is_majority = 2 * frequencies > len(sizes)
    majority_entries = is_majority[feature_idx]
    majority_idx = np.cumsum(is_majority) - 1
    is_missing = np.ones((len(sizes), is_majority.sum()), bool)
    is_missing[
        set_idx[majority_entries], majority_idx[feature_idx[majority_entries]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return (
        np.concatenate([set_idx[~majority_entries], missing_rows]),
        np.concatenate(
            [feature_idx[~majority_entries], np.flatnonzero(is_majority)[missing_cols]]
        ),
    )
