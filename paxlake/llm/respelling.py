"""Generate and normalise the obfuscated spellings used to evade word filters."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations, product

import ahocorasick

# Substitutes for each letter: leetspeak digits, symbols and Cyrillic homoglyphs.
_CHAR_SUBSTITUTIONS = {
    "a": "4@*а",
    "c": "с",
    "e": "3*е",
    "i": "1!*і",
    "l": "1",
    "o": "0*о",
    "s": "5$",
    "t": "7",
    "u": "*",
}
_SEPARATORS = " .-_*"
_MAX_SWAPPED, _MIN_UNTOUCHED = 3, 2
# Start at three repeats, because doubling a letter often produces a different valid word.
_REPEAT_COUNTS = range(3, 9)


def generate_obfuscations(word: str) -> Iterator[str]:
    """Yield variants of a word with up to three letters substituted, one letter repeated, or separators between letters."""
    for n_substitutions in range(1, min(_MAX_SWAPPED, len(word) - _MIN_UNTOUCHED) + 1):
        for positions in combinations(range(len(word)), n_substitutions):
            choices = (
                _CHAR_SUBSTITUTIONS.get(letter, "") if i in positions else letter
                for i, letter in enumerate(word)
            )
            yield from map("".join, product(*choices))
    yield from (
        word[:i] + letter * n_repeats + word[i + 1 :]
        for i, letter in enumerate(word)
        for n_repeats in _REPEAT_COUNTS
    )
    yield from (separator.join(word) for separator in _SEPARATORS)


class SpellingNormalizer:
    """Replace whole words and phrases in a single pass, resolving overlaps by leftmost-longest match."""

    def __init__(self, replacements: Mapping[str, str]):
        self._phrases = ahocorasick.Automaton()
        for phrase, replacement in replacements.items():
            self._phrases.add_word(phrase, (len(phrase), replacement))
        self._phrases.make_automaton()

    def respell(self, text: str) -> str:
        matches = (
            (last_index + 1 - length, last_index + 1, replacement)
            for last_index, (length, replacement) in self._phrases.iter(text)
        )
        parts, cursor = [], 0
        for start, end, replacement in sorted(
            matches, key=lambda match: (match[0], -match[1])
        ):
            if start >= cursor and not (
                text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
            ):
                parts += [text[cursor:start], replacement]
                cursor = end
        return "".join([*parts, text[cursor:]])
