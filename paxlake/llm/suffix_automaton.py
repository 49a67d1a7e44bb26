"""Suffix automaton over one shard of token sequences (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Accepts every substring of the input sequences. Each state groups substrings with the same end positions."""

    moves: list[dict]  # per-state transition table: token -> next state
    links: list[
        int
    ]  # suffix link: the state of the longest suffix that has more end positions
    lengths: list[int]  # length of the state's longest substring
    repeats: list[bool]  # whether the state's substrings occur more than once

    @classmethod
    def of(
        cls, sequences: Iterable[Sequence[Hashable]], counts: Iterable[int]
    ) -> SuffixAutomaton:
        """Build the automaton from ``sequences``, where ``counts`` gives the number of occurrences of each."""
        automaton = cls([{}], [-1], [0], [True])
        for sequence, count in zip(sequences, counts):
            state = 0
            for token in sequence:
                state = automaton._extend(state, token, count > 1)
        return automaton

    def matching_statistics(self, tokens: Iterable[Hashable]) -> Iterator[int]:
        """For each token, yield the length of the longest substring ending there that occurs in the shard twice or more.

        A text that is itself in the shard accounts for one occurrence, so this is its longest match elsewhere.
        """
        transitions, links, lengths, repeats = self
        state = match_length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(token, 0)
            match_length = match_length + 1 if state else 0
            yield match_length if repeats[state] else lengths[links[state]]

    def _extend(self, state: int, token: Hashable, is_duplicate: bool) -> int:
        transitions, links, lengths, repeats = self
        if token in transitions[state]:
            return self._seen_again(state, token)
        new_state = len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        repeats.append(is_duplicate)
        while state >= 0 and token not in transitions[state]:
            transitions[state][token] = new_state
            state = links[state]
        if state >= 0:
            links[new_state] = self._seen_again(state, token)
        return new_state

    def _seen_again(self, state: int, token: Hashable) -> int:
        """Return the state for the longest substring of ``state`` plus ``token``, and mark it as repeated.

        If the existing target state also holds longer substrings, it is split by cloning.
        """
        transitions, links, lengths, repeats = self
        target = transitions[state][token]
        if lengths[target] == lengths[state] + 1:
            repeats[target] = True
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        repeats.append(True)
        links[target] = clone
        while state >= 0 and transitions[state][token] == target:
            transitions[state][token] = clone
            state = links[state]
        return clone
