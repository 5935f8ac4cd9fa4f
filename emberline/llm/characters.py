"""Represent many texts as one code point array for vectorised character classification and folding in NumPy."""

import sys
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from emberline.llm.batches import offsets

_UNKNOWN = np.iinfo(np.uint32).max


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points, with NUL around each text, and the start offsets followed by the array length."""
    joined = "\0".join(["", *texts, ""])
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        offsets([len(text) + 1 for text in texts]) + 1,
    )


def from_code_points(code_points: np.ndarray) -> str:
    """Convert an array of code points to a string."""
    return code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le")


def is_word_character(character: str) -> bool:
    """Return whether the character is a Unicode letter, number or combining mark."""
    return unicodedata.category(character)[0] in "LMN"


class CharacterTable:
    """Applies a character-to-integer function to code point arrays, caching the result for each character."""

    def __init__(self, function: Callable[[str], int]):
        self._function = function
        self._values = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._values.take(code_points)
        if values.max(initial=0) < _UNKNOWN:
            return values
        uncached = np.flatnonzero(np.bincount(code_points[values == _UNKNOWN]))
        self._values[uncached] = [
            self._function(chr(code_point)) for code_point in uncached
        ]
        return self._values.take(code_points)
