"""Small synthetic corpora for tests."""

import random
import re
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.frames import create_small_dataframe

# Synthetic texts that exercise splitting, normalisation and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  leading and   trailing  ",
    "It's they'll WE'RE don't 'sx",
    "tabs\tand\r\nlines \n\n  end\x1c x\x00 y",
    "no\xa0 break   wide　   space\x85 à  b",
    "café ́x İstanbul ΟΔΟΣ ǅ ß ﬁ",
    "12345 3.14 ½ ४२",
    "日本語のテキスト 한국어 👩‍👩‍👧 🫠 \U000323b0",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|>",
    "a" * 301 + " " + "ab" * 200 + " " + "!" * 77 + " " + "." * 64,
]


def make_random_texts(count: int) -> list[str]:
    """Generate short random texts from edge-case characters, whitespace and special tokens."""
    rng = random.Random(0)
    characters = sorted(set("".join(EDGE_CASE_TEXTS[1:])))
    fragments = [
        *characters,
        *"       aaaeee!.,\n\n",
        "'s",
        "the",
        "<|endoftext|>",
        *map(chr, range(0x2000, 0x2010)),
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def make_random_words(
    count: int, seed: int, syllables: str = "ka lo mi ru te sha no vi pe du gro an"
) -> list[str]:
    """Generate words of two to four random syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def make_prose(count: int, seed: int, **kwargs) -> str:
    return " ".join(make_random_words(count, seed, **kwargs))


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with multiple partitions."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those that operators use internally."""
    column_names = "id row salt size count hash copy place bucket root item row_hash found vector cell payload number"
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in column_names.split()),
        "'extra' AS `odd.name`",
    )


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[start:] for start in range(width))))


def is_ascending(values: list) -> bool:
    return all(left <= right for left, right in pairwise(values))
