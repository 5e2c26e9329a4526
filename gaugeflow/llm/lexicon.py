"""Weighted lexicon matching with Aho-Corasick, robust to common word obfuscations."""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick

# Cyrillic and Greek homoglyphs for each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Leetspeak substitutions. Since 1 can mean either i or l, both normalize to i.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "l": "i",
}
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s"}
SYMBOL_AS_LETTER_PATTERN = re.compile(r"@(?<=\w@)(?=\w)|\$(?=\$?[^\W\d])")

# Common English insults, and phrases in which they are harmless.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dimwit",
    "dumbass",
    "fuck you",
    "go to hell",
    "idiot*",
    "imbecile",
    "jackass",
    "kill yourself",
    "loser",
    "moron*",
    "piece of shit",
    "scum",
    "scumbag",
    "shut up",
    "stupid",
)
ALLOWED_PHRASES = (
    "bastard file",
    "idiot proof",
    "idiot savant",
    "pond scum",
    "soap scum",
)

# Smoothing term added to the word count so that one match doesn't dominate a short text's score.
LENGTH_PRIOR = 100


class NormalizationTable(dict):
    """A lazily populated translation table that reduces text to words and spaces."""

    def __init__(self) -> None:
        super().__init__(
            {ord(c): latin for latin, glyphs in HOMOGLYPHS.items() for c in glyphs}
        )

    def __missing__(self, code: int) -> str | None:
        category = unicodedata.category(chr(code))
        is_ignorable = category == "Cf" or 0x300 <= code < 0x370
        self[code] = (
            None if is_ignorable else chr(code) if category[0] in "LMN" else " "
        )
        return self[code]


NORMALIZATION_TABLE = NormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words.

    Homoglyphs and styled letters are normalized, and invisible characters are removed.
    """
    text = unicodedata.normalize("NFKC", text)
    if any(symbol in text for symbol in SYMBOL_SUBSTITUTIONS):
        text = SYMBOL_AS_LETTER_PATTERN.sub(
            lambda match: SYMBOL_SUBSTITUTIONS[match[0]], text
        )
    return text.translate(NORMALIZATION_TABLE).lower().split()


def normalize_leetspeak(text: str) -> str:
    """Replace leetspeak characters with their canonical letters, preserving character offsets."""
    for char, replacement in LEET_SUBSTITUTIONS.items():
        text = text.replace(char, replacement)
    return text


def normalize_text(text: str) -> str:
    return normalize_leetspeak(" ".join(normalize_words(text)))


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A trailing ``*`` in an entry matches any suffix.

    A text's *density* is its total match weight per 100 words, and its score is the logistic
    function of ``bias + slope * density``. Matches within one of the ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0
    slope: float = 5.0


ENGLISH_INSULTS = Lexicon(dict.fromkeys(INSULTS, 1.0), ALLOWED_PHRASES)


class LexiconMatcher:
    """A lexicon compiled into one automaton, which finds entries and exceptions in one pass."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        by_weight = sorted(lexicon.weights.items(), key=lambda item: item[::-1])
        for entry, weight in [
            *by_weight,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if normalized := normalize_text(entry):
                pattern = f" {normalized}" if entry.endswith("*") else f" {normalized} "
                self.automaton.add_word(pattern, (len(pattern), weight, entry))
        self.automaton.make_automaton()

    def matches(self, words: list[str]) -> list[tuple[float, str]]:
        """Return ``(weight, entry)`` for the highest-weighted match at each start position."""
        if not len(self.automaton):
            return []
        padded_text = f" {' '.join(words)} "
        hits, exception_spans = [], []
        for end, (length, weight, entry) in self.automaton.iter(
            normalize_leetspeak(padded_text)
        ):
            start = end - length + 1
            if weight is None:
                exception_spans.append((start, end))
            elif not padded_text[start : end + 1].strip().isdigit():
                hits.append((start, end, weight, entry))

        exception_spans.sort()
        max_exception_ends = list(
            accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        best_matches: dict[int, tuple[float, str]] = {}
        for start, end, weight, entry in hits:
            if (
                max_exception_ends[bisect_right(exception_spans, (start, math.inf))]
                < end
            ):
                best_matches[start] = max(
                    best_matches.get(start, (weight, entry)), (weight, entry)
                )
        return list(best_matches.values())

    def assess(self, text: str) -> tuple[float, float, list[str]]:
        """Return the text's score, match density and distinct matched entries."""
        words = normalize_words(text)
        matches = self.matches(words)
        density = (
            100 * sum(weight for weight, _ in matches) / (len(words) + LENGTH_PRIOR)
        )
        score = 0.5 + 0.5 * math.tanh(
            (self.lexicon.bias + self.lexicon.slope * density) / 2
        )
        return score, density, sorted({entry for _, entry in matches})
