"""Align a text with a template using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text position, template position) pairs of matching words, increasing in both positions.

    Words that occur once on each side are anchors, and their longest increasing subsequence is kept. The gaps between
    anchors are aligned the same way, since more words are unique within a gap. Matches are first extended from each
    anchor over adjacent equal words.
    """
    aligned: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_start, text_end, template_start, template_end = gaps.pop()
        while (
            template_start
            and text_start < text_end
            and template_start < template_end
            and text[text_start] == template[template_start]
        ):
            aligned.append((text_start, template_start))
            text_start = text_start + 1
            template_start = template_start + 1
        while (
            template_end < len(template)
            and text_start < text_end
            and template_start < template_end
            and text[text_end - 1] == template[template_end - 1]
        ):
            text_end = text_end - 1
            template_end = template_end - 1
            aligned.append((text_end, template_end))
        if text_start == text_end or template_start == template_end:
            continue

        if anchors := longest_increasing_subsequence(
            _find_anchors(
                _index_word_positions(text, text_start, text_end),
                _index_word_positions(template, template_start, template_end),
            )
        ):
            aligned += anchors
            boundaries = [
                (text_start - 1, template_start - 1),
                *anchors,
                (text_end, template_end),
            ]
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in zip(boundaries, boundaries[1:])
            ]
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of sorted pairs whose second elements also increase, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        pile_tops[pile_index : pile_index + 1] = [pair[1]]
        piles[pile_index : pile_index + 1] = [
            (pair, piles[pile_index - 1] if pile_index else None)
        ]

    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions_by_word = defaultdict(list)
    for position in range(start, end):
        positions_by_word[words[position]].append(position)
    return positions_by_word


def _find_anchors(text_index: dict, template_index: dict) -> list[Pair]:
    """Pair words that occur once on each side. If there are none (e.g. a duplicated notice), use the rarest shared word."""
    shared = [
        (positions, template_index[word])
        for word, positions in text_index.items()
        if word in template_index
    ]
    unique = [
        (text_positions[0], template_positions[0])
        for text_positions, template_positions in shared
        if len(text_positions) == len(template_positions) == 1
    ]
    if unique or not shared:
        return unique
    text_positions, template_positions = min(
        shared, key=lambda positions: (len(positions[1]), len(positions[0]))
    )
    return [(text_positions[0], template_positions[0])]
