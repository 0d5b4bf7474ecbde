"""Plan sequence packing with non-negative least squares histogram packing (Krell et al., 2021).

The planner decides how often to use each combination of lengths. It only needs the length histogram, so the problem
size depends on the window length rather than the corpus size.
"""

from collections.abc import Iterator

import numpy as np

# Lengths are rounded up into this many buckets for the least squares fit, keeping the combinations in the thousands.
_N_LENGTH_BUCKETS = 256

PackingStrategy = tuple[list[int], int]


def plan_sequences(histogram: np.ndarray, max_depth: int = 3) -> list[PackingStrategy]:
    """Return (lengths, sequence count) strategies that together use exactly `histogram[n]` pieces of length n.

    The window length is the last index of the histogram. Combinations of up to `max_depth` lengths that fill the
    window are fitted to the histogram, their counts are rounded, and the remaining pieces are packed greedily.
    """
    remaining = histogram.astype(np.int64)
    window = len(histogram) - 1
    bucket_width = -(-window // _N_LENGTH_BUCKETS)
    n_buckets = window // bucket_width
    bucket_counts = (
        remaining[1 : n_buckets * bucket_width + 1]
        .reshape(n_buckets, bucket_width)
        .sum(axis=1)
    )
    combinations = list(_iter_integer_partitions(n_buckets, max_depth, n_buckets))
    matrix = np.array(
        [np.bincount(buckets, minlength=n_buckets + 1)[1:] for buckets in combinations],
        float,
    ).T
    repeat_counts = np.rint(
        non_negative_least_squares(matrix, bucket_counts.astype(float))
    ).astype(np.int64)

    strategies = []
    for index in np.flatnonzero(repeat_counts):
        n_needed = int(repeat_counts[index])
        while n_needed:
            lengths = [
                _reserve_longest(
                    remaining, (bucket - 1) * bucket_width + 1, bucket * bucket_width
                )
                for bucket in combinations[index]
            ]
            if not (n_sequences := _consume_reserved(remaining, lengths, n_needed)):
                break
            strategies.append((lengths, n_sequences))
            n_needed -= n_sequences
    while remaining[1:].any():
        lengths = []
        while length := _reserve_longest(remaining, 1, window - sum(lengths)):
            lengths.append(length)
        strategies.append(
            (lengths, _consume_reserved(remaining, lengths, int(histogram.sum())))
        )
    return strategies


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes the norm of `matrix @ x - target`, using the Lawson-Hanson active set method."""
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, int)
    tolerance = 1e-9 * np.abs(target).max(initial=0)
    residual = target
    while (gradient := residual @ matrix).max() > tolerance and (
        best_index := gradient.argmax()
    ) not in passive_set:
        passive_set = np.append(passive_set, best_index)
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            candidate = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(passive_set)), target @ columns
            )
            if not len(infeasible := np.flatnonzero(candidate < 0)):
                break
            step_sizes = current[infeasible] / (
                current[infeasible] - candidate[infeasible]
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (candidate - current), 0
            )
            solution[passive_set[infeasible[step_sizes.argmin()]]] = 0
            passive_set = np.delete(passive_set, infeasible[step_sizes.argmin()])
        solution[passive_set] = candidate
        previous_residual = residual
        residual = target - columns @ candidate
        if residual @ residual >= previous_residual @ previous_residual:
            break
    return solution


def _iter_integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of `total` into at most `max_parts` descending parts, none greater than `max_value`."""
    if not total:
        yield ()
        return
    for part in range(min(total, max_value), (total - 1) // max_parts, -1):
        for rest in _iter_integer_partitions(total - part, max_parts - 1, part):
            yield part, *rest


def _reserve_longest(remaining: np.ndarray, min_length: int, max_length: int) -> int:
    """Reserve the longest available piece in the length range and return its length, or 0 if there is none."""
    available = np.flatnonzero(remaining[min_length : max_length + 1])
    length = min_length + int(available[-1]) if len(available) else 0
    remaining[length] -= 1
    return length


def _consume_reserved(
    remaining: np.ndarray, reserved: list[int], max_sequences: int
) -> int:
    """Consume pieces for as many sequences of the reserved lengths as possible, up to `max_sequences`.

    Return the number of sequences filled.
    """
    lengths, per_sequence = np.unique(reserved, return_counts=True)
    remaining[lengths] += per_sequence
    n_sequences = min(max_sequences, int((remaining[lengths] // per_sequence).min()))
    remaining[lengths] -= n_sequences * per_sequence
    return n_sequences
