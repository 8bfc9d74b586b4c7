"""Word shingle multisets (bags), BagMinHash signatures and exact intersection sizes for a batch of texts.

Signatures follow Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Each unit
of an element's weight generates arrivals from a Poisson process seeded by the element, and each
arrival is assigned to a random slot. A slot stores its minimum arrival time, so two bags match in a
slot with probability equal to their weighted Jaccard similarity. Weights are integer counts, so
discretising them into units is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from leaksieve.llm.words import WordBatch
from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_POINTS_PER_BATCH = 2**14
_COLUMNS_PER_BATCH = 2**13


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 mixing function."""
    values = values + _SPLITMIX_INCREMENT
    values ^= values >> 30
    values *= _SPLITMIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIER_2
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class MultisetBatch:
    """A batch of ``count`` bags, where bag ``owners[i]`` has hash ``elements[i]`` with multiplicity ``weights[i]``."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    count: int

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> MultisetBatch:
        """Build bags of normalised word shingles. A text shorter than ``shingle_size`` is one shingle, if it has words."""
        words = WordBatch.of(texts).folded()
        vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = pd.util.hash_array(vocab_bytes, categorize=False)[words.codes]
        sizes = words.sizes()
        remaining = np.cumsum(sizes)[words.rows] - np.arange(len(hashes))
        shingles = hashes.copy()
        for offset in range(1, shingle_size):
            shingles = mix64(shingles)
            shingles[:-offset] += hashes[offset:] * (remaining[:-offset] > offset)
        is_complete = remaining >= np.minimum(sizes, shingle_size)[words.rows]
        bag_ids = words.rows[is_complete]
        shingles = shingles[is_complete]
        codes, uniques = pd.factorize(shingles + mix64(bag_ids.astype(np.uint64)))
        unique_idx = np.empty(len(uniques), np.intp)
        unique_idx[codes] = np.arange(len(codes))
        return cls(
            bag_ids[unique_idx], shingles[unique_idx], np.bincount(codes), len(texts)
        )

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.owners, self.weights, self.count).astype(np.int64)

    def digests(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each bag."""
        sums = np.zeros(self.count, np.uint64)
        np.add.at(
            sums,
            self.owners,
            mix64(mix64(self.elements + seed) + self.weights.astype(np.uint64)),
        )
        return sums.view(np.int64)

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return the minimum arrival time for each bag and slot, or infinity for an empty bag.

        Simulation stops at a time horizon by which all slots are very likely filled. Bags that still have
        an empty slot are rerun with the horizon doubled, so the result does not depend on the horizon.
        """
        min_times = np.full((self.count, num_slots), np.inf)
        sizes = self.sizes()
        horizons = num_slots * (np.log(num_slots) + 3) / np.maximum(sizes, 1)
        while (has_empty_slot := (sizes > 0) & np.isinf(min_times).any(axis=1)).any():
            _simulate_poisson_arrivals(
                min_times, horizons, *self._active_units(has_empty_slot, horizons)
            )
            horizons = horizons * 2
        # Reduce precision because the low-order bits of a logarithm can differ between processors.
        return min_times.astype(np.float32)

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise multiset intersection sizes. Only off-diagonal entries are valid."""
        entry, occurrence = _repeat_indices(self.weights)
        col_idx, _ = pd.factorize(
            mix64(self.elements[entry]) + occurrence.astype(np.uint64)
        )
        is_shared = np.bincount(col_idx) > 1
        bag_ids = self.owners[entry[is_shared[col_idx]]]
        col_idx = np.cumsum(is_shared)[col_idx[is_shared[col_idx]]] - 1
        overlaps = np.zeros((self.count, self.count), np.int64)
        for start in range(0, num_columns := int(is_shared.sum()), _COLUMNS_PER_BATCH):
            incidence = np.zeros(
                (self.count, min(_COLUMNS_PER_BATCH, num_columns - start)), np.float32
            )
            in_batch = (col_idx >= start) & (col_idx < start + _COLUMNS_PER_BATCH)
            incidence[bag_ids[in_batch], col_idx[in_batch] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return overlaps

    def _active_units(
        self, bag_mask: np.ndarray, horizons: np.ndarray
    ) -> list[np.ndarray]:
        """Return the bag id, seed and first arrival time of each weight unit with an arrival within the horizon.

        Each weight range (0, 1], (1, 2], (2, 4], (4, 8], ... starts as one process whose rate is the
        range's width. Ranges are bisected repeatedly: a random half inherits the first arrival, and the
        other half restarts from that time. Ranges above the weight or beyond the horizon are pruned
        without splitting, so a large weight costs little more than a small one.
        """
        entry, level = _repeat_indices(
            np.where(bag_mask[self.owners], np.frexp(self.weights - 1)[1] + 1, 0)
        )
        low = (1 << level) >> 1
        width = np.maximum(low, 1)
        seed = mix64(mix64(self.elements[entry]) + level.astype(np.uint64))
        time = _sample_exponential(seed) / width
        units = []
        while len(entry):
            is_active = (low < self.weights[entry]) & (
                time <= horizons[self.owners[entry]]
            )
            is_unit = is_active & (width == 1)
            to_split = is_active & (width > 1)
            units.append((self.owners[entry[is_unit]], seed[is_unit], time[is_unit]))
            entry = entry[to_split]
            low = low[to_split]
            seed = seed[to_split]
            time = time[to_split]
            width = width[to_split] // 2
            child_seed = mix64(seed + 1)
            sibling_seed = mix64(seed + 2)
            child_offset = (mix64(seed + 3) & 1).astype(np.int64) * width
            low = np.concatenate([low + child_offset, low + width - child_offset])
            time = np.concatenate(
                [time, time + _sample_exponential(sibling_seed) / width]
            )
            entry = np.tile(entry, 2)
            width = np.tile(width, 2)
            seed = np.concatenate([child_seed, sibling_seed])
        return [np.concatenate(part) for part in zip(*units)]


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band to a 64-bit key."""
    bands = signatures.view(np.uint32).reshape(len(signatures), num_bands, -1)
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for slot in range(bands.shape[2]):
        keys = mix64(keys) + bands[:, :, slot]
    return mix64(keys).view(np.int64)


def _simulate_poisson_arrivals(
    min_times: np.ndarray,
    horizons: np.ndarray,
    bag_ids: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
) -> None:
    """Simulate unit-rate Poisson processes from first arrival past the horizon, updating ``min_times`` in place."""
    num_slots = min_times.shape[1]
    while len(bag_ids):
        steps = (
            np.arange(1, _POINTS_PER_BATCH // len(bag_ids) + 2, dtype=np.uint64)[
                :, None
            ]
            * _SPLITMIX_INCREMENT
        )
        draws = mix64(seed + steps)
        times = np.cumsum(np.vstack([time, _sample_exponential(draws)]), axis=0)
        slot = ((draws & 0xFFFFFF) * num_slots >> 24).view(np.int64)
        np.minimum.at(
            min_times.reshape(-1),
            (bag_ids * num_slots + slot).ravel(),
            times[:-1].ravel(),
        )
        is_active = times[-1] <= horizons[bag_ids]
        bag_ids = bag_ids[is_active]
        seed = seed[is_active] + steps[-1]
        time = times[-1][is_active]
    min_times[min_times > horizons[:, None]] = np.inf


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Sample an exponential distribution with mean 1, using the upper 40 bits of ``random_bits``."""
    return -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)


def _repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based occurrence number."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]
