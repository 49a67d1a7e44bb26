"""A grammar for detecting abusive clauses, composed of small weighted finite-state transducers.

A lexicon maps each token to a symbol class. The negation and reported-speech transducers down-weight abusive words
in their scope, the target transducer marks possible targets, and the insult and threat transducers rewrite their
patterns to a match symbol. "You are an idiot" thus scores higher than "idiot" alone, and "you are not an idiot" far
lower. Before matching, obfuscated seed words are normalized, and those inside harmless idioms are masked.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping
from functools import cache, reduce
from itertools import product
from typing import NamedTuple

import ahocorasick

from paxlake.llm.respelling import SpellingNormalizer, generate_obfuscations
from paxlake.llm.transducers import Arc, Transducer

WORD = "word"
MATCH = "match"
QUOTE = "quote"
PAUSE = "pause"
CONTRAST = "contrast"
WRITER = "writer"
NEGATION = "negation"
SAYING = "saying"
ADDRESSEE = "addressee"
OTHERS = "others"
TARGET = "target"
INSULT = "insult"
INTENT = "intent"
HARM = "harm"
PERISH = "perish"
_ABUSIVE_SYMBOLS = (INSULT, HARM, PERISH)
_SCOPE_SYMBOLS = (QUOTE, PAUSE, CONTRAST, WRITER, NEGATION, SAYING)
_SYMBOLS = (
    WORD,
    MATCH,
    ADDRESSEE,
    OTHERS,
    TARGET,
    INTENT,
    *_SCOPE_SYMBOLS,
    *_ABUSIVE_SYMBOLS,
)

# English lexicon as (symbol, weight, words). Insults that also have a harmless meaning get a lower weight.
SEED_WORDS = (
    (
        INSULT,
        1.0,
        "asshole bastard bitch cretin dumbass idiot idiots imbecile loser losers moron morons scum scumbag",
    ),
    (INSULT, 0.8, "brainless disgusting dumb idiotic pathetic stupid vile worthless"),
    (
        INSULT,
        0.6,
        "clown clowns coward creep filth fool fools freak garbage jerk trash ugly vermin",
    ),
    (HARM, 1.0, "behead kill lynch murder rape shoot stab strangle torture"),
    (HARM, 0.4, "beat burn choke destroy drown hurt punch"),
    (PERISH, 1.0, "die rot suffer"),
    (
        INTENT,
        1.0,
        "deserve deserves going gonna hope i'll must shall should wanna we'll will",
    ),
    (ADDRESSEE, 1.0, "u ur you you're your yourself yourselves"),
    (OTHERS, 1.0, "he he's her him people she she's them they they're"),
    (
        NEGATION,
        1.0,
        "ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't weren't won't wouldn't",
    ),
    (
        SAYING,
        1.0,
        "according alleged called claimed claims quoted reported said says shouted told wrote yelled",
    ),
    (WRITER, 1.0, "i i've we we've"),
    (CONTRAST, 1.0, "although but however whereas"),
    (PAUSE, 1.0, ", :"),
    (QUOTE, 1.0, '"'),
)
_ABUSIVE_WORDS = tuple(
    word
    for symbol, _, words in SEED_WORDS
    if symbol in _ABUSIVE_SYMBOLS
    for word in words.split()
)

# Common phrases in which a seed word is harmless. Slashes separate the alternatives for one position.
IDIOMS = (
    "beat you/him/her/them to it",
    "shoot you/him/her/them a/an email/message/note/text",
    "would/wouldn't it hurt/kill you/him/her/them to",
    "take/takes/taking/took out the/your garbage/trash",
    "empty/emptied the/your garbage/trash",
    "garbage/trash bag/bags/bin/bins/cans/collection/collector/day/disposal/folder/truck",
    "the/a/your garbage/trash can",
    "april fool/fools",
    "feature/mission/scope creep",
    "jerk chicken",
    "kill switch",
    "kill your app/job/jobs/process/processes/server/session",
)

# Patterns and their weights. An integer is a wildcard gap of up to that many words.
INSULT_PATTERNS = {(TARGET, 4, INSULT): 1.5, (INSULT, 1, TARGET): 1.0, (INSULT,): 0.5}
THREAT_PATTERNS = {
    (INTENT, 3, HARM, 2, TARGET): 2.0,
    (HARM, 1, TARGET): 1.5,
    (TARGET, 1, INTENT, 2, PERISH): 2.0,
    (INTENT, 1, TARGET, 1, PERISH): 2.0,
}
_NEGATION_REACH = 3
_NEGATED = 0.1
_REPORTED = 0.25
_ABOUT_OTHERS = 0.6

_CLAUSE_PATTERN = re.compile(r"[^.!?;]+")
_QUOTE_PATTERN = re.compile('["“”„«»]')
_INVISIBLE_CHAR_PATTERN = re.compile(r"[\u00ad\u200b-\u200d\u2060\ufeff]")
_WORD_PATTERN = re.compile(r"\w+(?:'\w+)?")
_TOKEN_PATTERN = re.compile(f'{_WORD_PATTERN.pattern}|[",:]')
_DEFAULT_SYMBOL_WEIGHTS = {WORD: 1.0}


class Clause(NamedTuple):
    number: int  # zero-based index of the clause within its text
    weight: float


def tokenize_words(text: str) -> list[str]:
    """Split a text into words, using the same normalization as the grammar."""
    return _WORD_PATTERN.findall(_normalize_text(text))


class Grammar:
    """The composed transducer and its lexicon. Words starting with one of the weighted ``stems`` count as insults."""

    def __init__(self, stems: Mapping[str, float] | None = None):
        transducers = [
            _build_negation_transducer(),
            _build_reported_speech_transducer(),
            _build_target_transducer(),
            _build_pattern_transducer(INSULT_PATTERNS),
            _build_pattern_transducer(THREAT_PATTERNS),
            _build_single_match_transducer(),
        ]
        self._machine = reduce(Transducer.compose, transducers)
        self._stems = dict(stems or {})
        self._stem_lengths = sorted({len(stem) for stem in self._stems}, reverse=True)
        self._words = {
            word: (symbol, weight)
            for symbol, weight, words in SEED_WORDS
            for word in words.split()
        }

        # Prefilter: every pattern contains an abusive word, so clauses without one can be skipped.
        self._cues = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for keyword in [*self._stems, *_ABUSIVE_WORDS]:
            self._cues.add_word(keyword)
        self._cues.make_automaton()

    def matched_clauses(self, text: str) -> Iterator[Clause]:
        """Yield the clauses that match a pattern. A quotation may span clauses, but must close on the same line."""
        text = _normalize_text(text)
        if not self._has_cue(text):
            return
        clauses = (
            clause
            for line in text.split("\n")
            for clause in _CLAUSE_PATTERN.findall(_strip_unmatched_quote(line))
        )
        is_quoted = False
        for clause_idx, clause in enumerate(clauses):
            if self._has_cue(clause):
                if weight := self._machine.weigh(
                    map(self._read, _TOKEN_PATTERN.findall('"' * is_quoted + clause))
                ):
                    yield Clause(clause_idx, weight)
            is_quoted ^= clause.count('"') % 2 == 1

    def _has_cue(self, text: str) -> bool:
        return any(
            end < length or not text[end - length].isalnum()
            for end, length in self._cues.iter(text)
        )

    def _read(self, token: str) -> dict[str, float]:
        """Map a token to weighted symbols. Pattern words also map to ``WORD``, so each path scores only one match."""
        symbol, weight = self._words.get(token, (WORD, 1.0))
        if symbol == WORD:
            for length in self._stem_lengths:
                if token[:length] in self._stems:
                    return {
                        INSULT: self._stems[token[:length]]
                    } | _DEFAULT_SYMBOL_WEIGHTS
        return (
            {symbol: weight} | _DEFAULT_SYMBOL_WEIGHTS
            if symbol in (INTENT, *_ABUSIVE_SYMBOLS)
            else {symbol: weight}
        )


def _normalize_text(text: str) -> str:
    normalized = (
        _INVISIBLE_CHAR_PATTERN.sub("", unicodedata.normalize("NFKC", text))
        .lower()
        .replace("’", "'")
    )
    return _get_spelling_normalizer().respell(_QUOTE_PATTERN.sub('"', normalized))


@cache
def _get_spelling_normalizer() -> SpellingNormalizer:
    """Return the normalizer. It is built once per process because it is far larger than its source word lists."""
    expanded_idioms = (
        words
        for idiom in IDIOMS
        for words in product(*(slot.split("/") for slot in idiom.split()))
    )
    masked_idioms = {
        " ".join(words): " ".join(
            "_" if word in _ABUSIVE_WORDS else word for word in words
        )
        for words in expanded_idioms
    }
    return SpellingNormalizer(
        {
            spelling: word
            for word in _ABUSIVE_WORDS
            for spelling in generate_obfuscations(word)
        }
        | masked_idioms
    )


def _strip_unmatched_quote(line: str) -> str:
    return " ".join(line.rsplit('"', 1)) if line.count('"') % 2 else line


def _build_negation_transducer() -> Transducer:
    """Build a transducer that down-weights negated abusive words.

    The state is the number of words left in the scope of the last negation. A pause or contrast ends the scope.
    """
    scopes = range(_NEGATION_REACH + 1)
    arcs = [Arc(scope, NEGATION, WORD, _NEGATION_REACH) for scope in scopes]
    arcs += [
        Arc(scope, symbol, symbol, 0)
        for scope in scopes
        for symbol in (PAUSE, CONTRAST)
    ]
    arcs += [
        Arc(
            scope,
            symbol,
            symbol,
            max(scope - 1, 0),
            _NEGATED if scope and symbol in _ABUSIVE_SYMBOLS else 1.0,
        )
        for scope in scopes
        for symbol in _SYMBOLS
        if symbol not in (NEGATION, PAUSE, CONTRAST)
    ]
    return Transducer(0, arcs, scopes)


def _build_reported_speech_transducer() -> Transducer:
    """Build a transducer that down-weights abusive words in quotations, and in reported speech up to a contrast."""
    # State -> symbol -> next state. Unlisted symbols follow the WORD transition.
    transitions = {
        "own": {
            WORD: "own",
            QUOTE: "quoted",
            SAYING: "reported",
            WRITER: "first person",
        },
        "first person": {WORD: "own", QUOTE: "quoted"},
        "reported": {WORD: "reported", QUOTE: "quoted", CONTRAST: "own"},
        "quoted": {WORD: "quoted", QUOTE: "own"},
    }
    arcs = []
    for (state, next_states), symbol in product(transitions.items(), _SYMBOLS):
        # Preserve SAYING so that no pattern spans a reporting verb and mistakes the speaker for the target.
        output_symbol = WORD if symbol in (QUOTE, WRITER, CONTRAST) else symbol
        weight = (
            _REPORTED
            if state in ("reported", "quoted") and symbol in _ABUSIVE_SYMBOLS
            else 1.0
        )
        arcs.append(
            Arc(
                state,
                symbol,
                output_symbol,
                next_states.get(symbol, next_states[WORD]),
                weight,
            )
        )
    return Transducer("own", arcs, transitions)


def _build_target_transducer() -> Transducer:
    """Build a transducer that rewrites each mention of a person to either ``TARGET`` or a plain ``WORD``."""
    weights = {ADDRESSEE: 1.0, OTHERS: _ABOUT_OTHERS}
    arcs = [
        Arc(0, symbol, WORD if symbol in weights else symbol, 0) for symbol in _SYMBOLS
    ]
    return Transducer(
        0,
        arcs
        + [Arc(0, symbol, TARGET, 0, weight) for symbol, weight in weights.items()],
        [0],
    )


def _build_pattern_transducer(patterns: Mapping[tuple, float]) -> Transducer:
    """Build a transducer that copies its input, optionally rewriting a pattern to plain words and a ``MATCH``."""
    arcs = [Arc("outside", symbol, symbol, "outside") for symbol in _SYMBOLS]
    for pattern, weight in patterns.items():
        sources = ["outside"]
        for step, (symbol, gap) in enumerate(zip(pattern[::2], pattern[1::2])):
            gap_states = [(pattern, step, skipped) for skipped in range(gap + 1)]
            arcs += [Arc(source, symbol, WORD, gap_states[0]) for source in sources]
            arcs += [
                Arc(source, WORD, WORD, target)
                for source, target in zip(gap_states, gap_states[1:])
            ]
            arcs += [Arc(state, PAUSE, PAUSE, state) for state in gap_states]
            sources = gap_states
        arcs += [
            Arc(source, pattern[-1], MATCH, "outside", weight) for source in sources
        ]
    return Transducer("outside", arcs, ["outside"])


def _build_single_match_transducer() -> Transducer:
    arcs = [
        Arc(state, symbol, symbol, state)
        for state in ("before", "after")
        for symbol in (WORD, PAUSE, SAYING)
    ]
    return Transducer(
        "before", [*arcs, Arc("before", MATCH, MATCH, "after")], ["after"]
    )
