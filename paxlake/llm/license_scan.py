"""Detect licenses in documents by aligning their text with license templates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from paxlake.llm.license_templates import TEMPLATES, LicenseTemplate
from paxlake.llm.patience import Pair, align
from paxlake.llm.tasks import map_texts
from paxlake.llm.text import plain_words


class _LicenseMatch(NamedTuple):
    license: str
    category: str
    coverage: float
    matched_words: int
    start: int
    end: int

    def standing(self) -> tuple:
        unmatched_words = self.end - self.start - self.matched_words
        return (
            unmatched_words - self.matched_words,
            -self.coverage,
            self.license,
            self.start,
        )


_MATCH_SCHEMA = "struct<license: string, category: string, coverage: double, matched_words: int, start: int, end: int>"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    max_gap: int = 12,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``licenses`` detected anywhere in its ``text``, best match first.

    Each match has the ``license``, its ``category``, ``coverage`` (the fraction of template words aligned),
    ``matched_words``, and the word offsets ``start`` and ``end`` (exclusive). Matching ignores case and punctuation,
    and allows insertions of up to ``max_gap`` consecutive words, such as a copyright holder's name. Overlapping
    matches are ranked by matched minus unmatched words, then by highest coverage, then by license name. Each license
    is listed at most once.

    Null or empty text has no matches. Null IDs and duplicate rows are preserved, and extra columns are ignored.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("the coverage is a share above 0 and up to 1")
    matchers = [
        _TemplateMatcher(template, min_coverage, max_gap) for template in templates
    ]
    vocabulary = {word for matcher in matchers for word in matcher.words}

    def scan_batch(texts: list[bytes]) -> Iterator[list[_LicenseMatch]]:
        for words in map(plain_words, texts):
            present_words = vocabulary.intersection(words)
            candidates = (
                matcher for matcher in matchers if matcher.could_match(present_words)
            )
            yield _select_best_matches(
                [match for matcher in candidates for match in matcher.matches(words)]
            )

    return docs.select(
        "doc_id",
        map_texts("text", scan_batch, f"array<{_MATCH_SCHEMA}>").alias("licenses"),
    )


class _TemplateMatcher:
    def __init__(self, template: LicenseTemplate, min_coverage: float, max_gap: int):
        self.words = plain_words(template.text.encode())
        if not self.words:
            raise ValueError(f"a template of {template.license} has no words")
        self._template = template
        self._min_coverage = min_coverage
        self._max_gap = max_gap
        self._counts = Counter(self.words)
        required_phrases = [plain_words(phrase.encode()) for phrase in template.marks]
        self._marks = [_to_padded_phrase(phrase) for phrase in required_phrases]
        self._mark_words = set().union(*required_phrases)

    def could_match(self, present_words: set[bytes]) -> bool:
        """Return whether these words could reach the minimum coverage. This prefilter rejects most texts."""
        if not self._mark_words <= present_words:
            return False
        return (
            sum(self._counts[word] for word in self._counts.keys() & present_words)
            / len(self.words)
            >= self._min_coverage
        )

    def matches(self, words: list[bytes]) -> Iterator[_LicenseMatch]:
        """Yield template matches. Spans dense in template words are aligned separately, so more words are unique."""
        for start, end in self._stretches(words):
            span_words = words[start:end]
            if not self.could_match(set(span_words)):
                continue
            alignment = max(self._unbroken(align(span_words, self.words)), key=len)
            match_start = start + alignment[0][0]
            match_end = start + alignment[-1][0] + 1
            coverage, matched_text = len(alignment) / len(
                self.words
            ), _to_padded_phrase(words[match_start:match_end])
            if coverage >= self._min_coverage and all(
                phrase in matched_text for phrase in self._marks
            ):
                yield _LicenseMatch(
                    self._template.license,
                    self._template.category,
                    coverage,
                    len(alignment),
                    match_start,
                    match_end,
                )

    def _stretches(self, words: list[bytes]) -> Iterator[Pair]:
        positions = [
            position for position, word in enumerate(words) if word in self._counts
        ]
        start = positions[0]
        for position, next_position in zip(positions, positions[1:]):
            if next_position - position - 1 > self._max_gap:
                yield start, position + 1
                start = next_position
        yield start, positions[-1] + 1

    def _unbroken(self, alignment: list[Pair]) -> Iterator[list[Pair]]:
        start = 0
        for index, (prev_pair, pair) in enumerate(zip(alignment, alignment[1:]), 1):
            if (pair[0] - prev_pair[0]) - (pair[1] - prev_pair[1]) > self._max_gap:
                yield alignment[start:index]
                start = index
        yield alignment[start:]


def _to_padded_phrase(words: Sequence[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _select_best_matches(matches: list[_LicenseMatch]) -> list[_LicenseMatch]:
    covered_positions: set[int] = set()
    best_by_license: dict[str, _LicenseMatch] = {}
    for match in sorted(matches, key=_LicenseMatch.standing):
        if covered_positions.isdisjoint(positions := range(match.start, match.end)):
            covered_positions.update(positions)
            best_by_license.setdefault(match.license, match)
    return list(best_by_license.values())
