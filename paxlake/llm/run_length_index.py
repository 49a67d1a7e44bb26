"""Run-length encoded Burrows-Wheeler transform (BWT) of one shard (the r-index; Gagie, Navarro and Prezza, 2018)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_KEY_BITS = 63


class RunLengthIndex:
    """An index over byte strings whose size scales with the number of BWT runs rather than the number of bytes.

    More repetitive input produces fewer runs. Each string ends with a unique sentinel so that matches cannot
    cross string boundaries; positions include these sentinels.
    """

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.array([len(string) for string in strings])
        self.ends = np.cumsum(self.lengths + 1) - 1
        symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(
            np.int32
        ) + len(strings)
        symbols[self.ends] = np.arange(len(strings))

        bwt_positions = (build_suffix_array(symbols) - 1) % len(symbols)
        bwt = symbols[bwt_positions]
        self.first_rows = np.flatnonzero(_differs_from_previous(bwt))
        self.last_rows = np.append(self.first_rows[1:], len(symbols)) - 1
        first_samples = bwt_positions[self.first_rows]
        last_samples = bwt_positions[self.last_rows]

        # LF mapping (one step back in the text) sends each run to consecutive rows, ordered by the run's symbol.
        run_order = np.argsort(bwt[self.first_rows], kind="stable")
        run_lengths = (self.last_rows - self.first_rows + 1)[run_order]
        self.shifts = np.empty_like(run_order)
        self.shifts[run_order] = (
            np.cumsum(run_lengths) - run_lengths - self.first_rows[run_order]
        )

        # Only run boundaries get new neighbours under LF mapping. Compute their longest common prefixes from the samples.
        lcp_lengths = _common_prefix_lengths(
            symbols, last_samples[run_order[:-1]], first_samples[run_order[1:]]
        )
        self.match_above, self.match_below = np.zeros((2, len(run_order)), np.int32)
        self.match_above[run_order[1:]] = self.match_below[run_order[:-1]] = lcp_lengths

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        All strings are traversed backwards in lockstep. The longest match is always in an adjacent row: within
        a run it grows by one symbol, and at a run boundary it is read from the samples.
        """
        rows, runs = self._walk()
        positions = np.arange(len(rows))
        ends_by_direction = []
        for boundary_rows, samples in (
            (self.first_rows, self.match_above),
            (self.last_rows, self.match_below),
        ):
            # Extending a match to the left does not move its end, so propagate the end back from the last sample seen.
            match_ends = np.where(
                rows == boundary_rows[runs], positions + samples[runs], len(rows)
            )
            match_ends[self.ends] = self.ends
            ends_by_direction.append(np.minimum.accumulate(match_ends[::-1])[::-1])
        return np.maximum(*ends_by_direction) - positions

    def _walk(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each position, the BWT row and run where the backward traversal reads its symbol."""
        visited_rows, visited_runs = np.zeros((2, self.ends[-1] + 1), np.intp)
        rows = np.argsort(-self.lengths, kind="stable")
        positions = self.ends[rows]
        lengths = self.lengths[rows]
        for n_active in np.searchsorted(-lengths, -np.arange(lengths[0])).tolist():
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            visited_rows[positions] = rows
            visited_runs[positions] = runs = self.last_rows.searchsorted(rows)
            rows += self.shifts[runs]
        return visited_rows, visited_runs


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    row_bits = len(symbols).bit_length()
    prefix_length = (_KEY_BITS - row_bits) // symbol_bits
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: len(symbols[offset:])] |= symbols[offset:]

    ranks = np.empty(len(symbols), np.int32)
    suffixes = rows = np.arange(len(symbols))
    while rows.size:
        keys, suffixes = _sort_by_key(keys, suffixes, row_bits)
        is_group_start = _differs_from_previous(keys)
        ranks[suffixes] = groups = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        suffixes, rows = suffixes[tied], rows[tied]
        keys = groups[tied] << row_bits | ranks[prefix_length:][suffixes]
        prefix_length *= 2

    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(symbols))
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs that fit are packed into one integer, which sorts several times faster."""
    if int(keys.max()).bit_length() + value_bits > _KEY_BITS:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & (1 << value_bits) - 1


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, stride: int = 16
) -> np.ndarray:
    """Return the longest common prefix length of the suffixes at each pair of distinct positions."""
    windows = sliding_window_view(np.pad(symbols, (0, stride)), stride)
    lengths = np.zeros(len(left), np.int32)
    pending, offset = np.arange(len(left)), 0
    while pending.size:
        mismatches = windows[left[pending] + offset] != windows[right[pending] + offset]
        lengths[pending] = offset + mismatches.argmax(axis=1)
        pending = pending[~mismatches.any(axis=1)]
        offset = offset + stride
    return lengths
