"""Weighted finite-state transducers that rewrite one symbol at a time.

Weights are multiplied along a path and summed over paths, so a transducer that accepts one match counts all matches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from typing import NamedTuple


class Arc(NamedTuple):
    source: Hashable
    reads: str
    writes: str
    target: Hashable
    weight: float = 1.0


class Transducer:
    def __init__(
        self, start: Hashable, arcs: Iterable[Arc], finals: Iterable[Hashable]
    ):
        self.start, self.finals = start, frozenset(finals)
        self.arcs: dict[Hashable, dict[str, list[Arc]]] = {start: {}}
        for arc in arcs:
            self.arcs.setdefault(arc.source, {}).setdefault(arc.reads, []).append(arc)
            self.arcs.setdefault(arc.target, {})

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition: a single transducer equivalent to feeding this one's output into ``other``."""
        state_pairs = [(self.start, other.start)]
        state_ids, arcs = {state_pairs[0]: 0}, []
        for source, (left, right) in enumerate(state_pairs):
            for left_arc in (
                arc for symbol_arcs in self.arcs[left].values() for arc in symbol_arcs
            ):
                for right_arc in other.arcs[right].get(left_arc.writes, ()):
                    pair = (left_arc.target, right_arc.target)
                    if pair not in state_ids:
                        state_ids[pair] = len(state_pairs)
                        state_pairs.append(pair)
                    arcs.append(
                        Arc(
                            source,
                            left_arc.reads,
                            right_arc.writes,
                            state_ids[pair],
                            left_arc.weight * right_arc.weight,
                        )
                    )
        finals = [
            state_ids[left, right]
            for left, right in state_pairs
            if left in self.finals and right in other.finals
        ]
        return Transducer(0, arcs, finals)

    def weigh(self, inputs: Iterable[Mapping[str, float]]) -> float:
        """Return the total weight of all accepting paths, given the weighted candidate symbols at each position."""
        state_weights = {self.start: 1.0}
        for symbol_weights in inputs:
            next_weights = defaultdict(float)
            for state, weight in state_weights.items():
                for symbol, likelihood in symbol_weights.items():
                    for arc in self.arcs[state].get(symbol, ()):
                        next_weights[arc.target] += weight * likelihood * arc.weight
            state_weights = next_weights
        return sum(
            weight for state, weight in state_weights.items() if state in self.finals
        )
