"""Three text tokenizers that intentionally differ in how they handle case and empty tokens."""

from functools import cache
from string import ascii_lowercase, digits

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import expr, lower

from emberline.functions.fields import split_drop_trailing_empty
from emberline.functions.sql_text import quote_identifier, sql_string

# Characters matched by \s in Spark's regular expressions.
ASCII_SPACE = " \t\n\x0b\f\r"
# Java compiles an enumerated character class to a lookup table, which is several times faster than ranges.
_DISALLOWED_CHARS = f"[^{ascii_lowercase}{digits}{ASCII_SPACE}]"


def split_words(line: Column) -> Column:
    """Split a line on runs of whitespace, preserving case.

    An empty or indented line yields one leading empty token; a whitespace-only line yields no tokens.
    """
    return split_drop_trailing_empty(line, r"\s+", ASCII_SPACE)


def tokenize(text: Column) -> Column:
    """Lowercase text and split on each whitespace character to produce tokens for the classifiers.

    Matches MLlib's ``Tokenizer``, except that it propagates nulls and is locale-independent.
    """
    return split_drop_trailing_empty(lower(text), r"\s", ASCII_SPACE)


def clean_words(column: str) -> Column:
    """Return lowercase ASCII alphanumeric tokens, excluding single-character tokens and stop words.

    Other characters are stripped before splitting, so ``e-mail`` becomes ``email`` and ``don't`` becomes
    ``dont``, which is not in the stop word list. Order and duplicates are preserved.
    """
    return expr(_clean_words_sql(quote_identifier(column)))


def clean_text(column: str) -> Column:
    """Join the tokens from ``clean_words`` with single spaces."""
    return expr(clean_text_sql(quote_identifier(column)))


def clean_text_sql(text_expr: str) -> str:
    """Build the SQL equivalent of ``clean_text`` for the SQL expression ``text_expr``."""
    return f"array_join({_clean_words_sql(text_expr)}, ' ')"


def _clean_words_sql(text_expr: str) -> str:
    return rf"""filter(
        split(regexp_replace(lower({text_expr}), {sql_string(_DISALLOWED_CHARS)}, ''), '\\s+'),
        word -> octet_length(word) > 1 AND word NOT IN ({_stop_words_sql()}))"""


@cache
def _stop_words_sql() -> str:
    return ", ".join(map(sql_string, StopWordsRemover.loadDefaultStopWords("english")))
