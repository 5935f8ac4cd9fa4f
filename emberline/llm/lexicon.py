"""Match lexicon terms, including obfuscated spellings, in a single Aho-Corasick pass."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np

from emberline.llm.characters import (
    CharacterTable,
    from_code_points,
    to_code_points,
    is_word_character,
)

# Maps each Latin letter to the lowercase letters of other alphabets that resemble it in either case.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "јϳ",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "ηո",
    "o": "оοօ",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Leetspeak digits and symbols. "1" is ambiguous, so it is kept as a placeholder that matches both i and l.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "1",
    "|": "1",
}
# A term ending in this wildcard is matched as a word prefix.
STEM_WILDCARD = "*"

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SPACE, _INVISIBLE = ord(" "), 0xAD
_OTHER, _DIGIT, _LETTER = range(3)
_EXCEPTION = -1


class NormalizedTexts(NamedTuple):
    """Concatenated normalized texts. ``kinds`` records whether each character was a letter, a digit or neither."""

    codes: np.ndarray
    kinds: np.ndarray
    text_starts: np.ndarray

    def word_counts(self) -> np.ndarray:
        """Count the alphanumeric runs in each text."""
        in_word = self.kinds != _OTHER
        return np.diff(
            np.searchsorted(
                1 + np.flatnonzero(in_word[1:] & ~in_word[:-1]), self.text_starts
            )
        )

    def words_only(self) -> str:
        """Return the concatenated texts, replacing each non-word, non-space character with a newline."""
        is_word_or_space = (self.kinds != _OTHER) | (self.codes == _SPACE)
        return from_code_points(
            np.where(is_word_or_space, self.codes, np.uint32(ord("\n")))
        ).replace("1", "i")


class TextNormalizer:
    """Normalizes texts for term matching.

    Applies NFKC normalization and lowercasing, replaces homoglyphs and leetspeak,
    removes invisible characters, and collapses each run of whitespace to a single space.
    """

    def __init__(self):
        self._folded = CharacterTable(_normalize_character)
        self._kinds = CharacterTable(
            lambda character: is_word_character(character) * (2 - character.isnumeric())
        )

    def __call__(self, texts: Iterable[str]) -> NormalizedTexts:
        code_points, text_starts = to_code_points(
            [unicodedata.normalize("NFKC", text) for text in texts]
        )
        normalized = NormalizedTexts(
            self._folded(code_points),
            self._kinds(code_points).astype(np.uint8),
            text_starts,
        )
        normalized = _drop_positions(
            normalized, np.flatnonzero(normalized.codes == _INVISIBLE)
        )
        is_space = normalized.codes == _SPACE
        return _drop_positions(normalized, np.flatnonzero(is_space[1:] & is_space[:-1]))


class TermMatches(NamedTuple):
    """Parallel arrays holding each match's text index, term index and span in the normalized characters."""

    texts: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class TermMatcher:
    """Matches terms as whole words, ignoring matches inside an exception phrase. Numbers never match a term."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()):
        self.fold = TextNormalizer()
        phrases = [*terms, *exceptions]
        patterns = from_code_points(
            self.fold(
                phrase.removesuffix(STEM_WILDCARD).strip() for phrase in phrases
            ).codes
        ).split("\0")
        entries = defaultdict(list)
        for index, (phrase, pattern) in enumerate(zip(phrases, patterns[1:])):
            entry = (
                index if index < len(terms) else _EXCEPTION,
                pattern,
                phrase.endswith(STEM_WILDCARD),
            )
            entries[_to_match_text(pattern)].append(entry)
        self._automaton = ahocorasick.Automaton()
        for match_key, candidates in entries.items():
            self._automaton.add_word(match_key, (len(match_key), candidates))
        self._automaton.make_automaton()

    def find(self, normalized: NormalizedTexts) -> TermMatches:
        """Return all matches in texts already normalized by ``fold``."""
        text = from_code_points(normalized.codes)
        is_letter = (normalized.kinds == _LETTER).tobytes()
        matches = []
        for last_index, (length, candidates) in (
            self._automaton.iter(_to_match_text(text)) if len(self._automaton) else ()
        ):
            start = last_index + 1 - length
            end = last_index + 1
            if is_letter[start - 1] or True not in is_letter[start:end]:
                continue
            substring = text[start:end]
            for term_index, pattern, is_stem in candidates:
                is_match = substring == pattern or all(
                    actual in (expected, "1")
                    for actual, expected in zip(substring, pattern)
                )
                if is_match and (is_stem or not is_letter[end]):
                    matches.append((start, term_index, end))
        starts, term_indices, ends = (
            np.array(sorted(matches), np.int64).reshape(-1, 3).T
        )
        is_valid = ends > np.maximum.accumulate(ends * (term_indices == _EXCEPTION))
        text_indices = (
            np.searchsorted(normalized.text_starts, starts[is_valid], side="right") - 1
        )
        return TermMatches(
            text_indices, term_indices[is_valid], starts[is_valid], ends[is_valid]
        )


def _normalize_character(character: str) -> int:
    if unicodedata.category(character) == "Cf":
        return _INVISIBLE
    lower = character.lower()[0]
    return (
        _SPACE
        if character.isspace()
        else ord(_HOMOGLYPH_TO_LATIN.get(lower) or LEET_SUBSTITUTIONS.get(lower, lower))
    )


def _drop_positions(
    normalized: NormalizedTexts, positions: np.ndarray
) -> NormalizedTexts:
    if not len(positions):
        return normalized
    text_starts = normalized.text_starts - np.searchsorted(
        positions, normalized.text_starts
    )
    return NormalizedTexts(
        np.delete(normalized.codes, positions),
        np.delete(normalized.kinds, positions),
        text_starts,
    )


def _to_match_text(normalized: str) -> str:
    """Map l and 1 to i so the automaton treats all three alike. Candidate matches are verified afterwards."""
    return normalized.replace("l", "i").replace("1", "i")
