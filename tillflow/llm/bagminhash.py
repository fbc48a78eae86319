"""BagMinHash signatures: two bags match in each component with a probability equal to their weighted Jaccard index.

See Ertl, "BagMinHash - minwise hashing algorithm for weighted sets", 2018. Weights are integers, and each weight
level 1, 2, ... of each element has a rate-1 Poisson process seeded by that element. Every point is assigned to a
random signature component, which keeps the earliest point across all levels up to each element's weight.

Levels are not enumerated individually. The ranges (0, 1], (1, 2], (2, 4], ... each start as one process at their
combined rate and are split in half lazily. A process is pruned once its next point is too late to update any
component, so the cost scales with the number of elements rather than their weights. Each step is vectorized across
all processes in a batch of bags.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillflow.llm.words import GOLDEN_GAMMA, mix64

_POINTS_PER_STEP = 1 << 16
_MAX_STRIDE = 256


class _PoissonProcesses(NamedTuple):
    """A batch of Poisson processes, each covering levels (`low`, `high`] of one element. `time` is the next arrival."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(values[indices] for values in self))


def compute_signatures(
    bags: list[tuple[np.ndarray, np.ndarray]], num_hashes: int
) -> np.ndarray:
    """Compute one signature of `num_hashes` values per bag.

    Each bag is a pair of arrays: distinct 64-bit elements and their weights. An empty bag gets an all-zero signature.
    """
    min_times = np.full((len(bags), num_hashes), np.inf)
    signatures = np.zeros((len(bags), num_hashes), np.uint64)
    processes = _init_processes(bags)
    while len(processes.bag):
        is_single_level = processes.high - processes.low == 1
        advanced = _emit_points(processes.where(is_single_level), min_times, signatures)
        cutoff = min_times.max(axis=1)
        successors = advanced, *_split_processes(processes.where(~is_single_level))
        active = [
            batch.where((batch.low < batch.weight) & (batch.time < cutoff[batch.bag]))
            for batch in successors
        ]
        processes = _concat_processes(active)
    return signatures


def _init_processes(bags: list[tuple[np.ndarray, np.ndarray]]) -> _PoissonProcesses:
    elements, weights = (np.concatenate(column) for column in zip(*bags))
    bag_ids = np.repeat(
        np.arange(len(bags)), [len(bag_elements) for bag_elements, _ in bags]
    )
    batches, low, high = [], 0, 1
    while not batches or len(elements):
        seeds = mix64(mix64(elements) + np.uint64(high))
        bounds = np.full(len(seeds), low), np.full(len(seeds), high)
        batches.append(
            _PoissonProcesses(
                bag_ids,
                weights,
                *bounds,
                seeds,
                _sample_exponential(seeds) / (high - low),
            )
        )
        mask = weights > high
        elements = elements[mask]
        weights = weights[mask]
        bag_ids = bag_ids[mask]
        low = high
        high = 2 * high
    return _concat_processes(batches)


def _split_processes(
    processes: _PoissonProcesses,
) -> tuple[_PoissonProcesses, _PoissonProcesses]:
    """Split each process's level range in half.

    One half, chosen with equal probability, inherits the next point. The other half's first point arrives after it.
    """
    width = (processes.high - processes.low) // 2
    selected_side = mix64(processes.seed + GOLDEN_GAMMA) >> 63

    def build_half(side: int) -> _PoissonProcesses:
        low = processes.low + side * width
        seeds = mix64(processes.seed + np.uint64(1 + side))
        delay = np.where(selected_side == side, 0.0, _sample_exponential(seeds) / width)
        return processes._replace(
            low=low, high=low + width, seed=seeds, time=processes.time + delay
        )

    return build_half(0), build_half(1)


def _emit_points(
    processes: _PoissonProcesses, min_times: np.ndarray, signatures: np.ndarray
) -> _PoissonProcesses:
    """Advance and return the single-level processes, updating `min_times` and `signatures` in place.

    The number of points generated per process grows as fewer processes remain.
    """
    num_hashes = min_times.shape[1]
    stride = min(_POINTS_PER_STEP // (len(processes.bag) + 1) + 1, _MAX_STRIDE)
    seeds = (
        processes.seed
        + GOLDEN_GAMMA * np.arange(1, stride + 1, dtype=np.uint64)[:, None]
    )
    points = mix64(seeds)
    arrival_times = np.vstack([processes.time, _sample_exponential(mix64(points))])
    for step in range(stride):
        arrival_times[step + 1] += arrival_times[step]

    indices = (
        processes.bag * num_hashes
        + (((points >> 32) * np.uint64(num_hashes)) >> 32).astype(np.int64)
    ).ravel()
    candidate_times = arrival_times[:-1].ravel()
    np.minimum.at(min_times.ravel(), indices, candidate_times)
    is_earliest = min_times.ravel()[indices] == candidate_times
    signatures.ravel()[indices[is_earliest]] = points.ravel()[is_earliest]
    return processes._replace(seed=seeds[-1], time=arrival_times[-1])


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Convert random bits to exponentially distributed samples with mean 1."""
    return -np.log(((random_bits >> 11).astype(np.int64) + 1) * 2.0**-53)


def _concat_processes(batches: list[_PoissonProcesses]) -> _PoissonProcesses:
    return _PoissonProcesses(*map(np.concatenate, zip(*batches)))
