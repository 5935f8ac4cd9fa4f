"""Tests for splitting, tokenising, cleaning and hashing text."""

import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col, expr

from emberline.functions.fields import format_plain_decimal, split_record
from emberline.functions.text import clean_text, split_words, tokenize
from emberline.operators.features import hash_terms
from emberline.operators.frames import create_small_dataframe
from emberline.plans import words as word_queries
from emberline.plans.common_sql import STOP_WORDS
from emberline.sql import register_text_cleaner
from tests.plain_python import hash_bucket
from tests.support import assert_same_rows, evaluate, make_lines_df

PIECES = st.sampled_from([*" \t\n\x0b\f\r\xa0'-.aZ9éİΣK🙂", "the", "The", "ab", "  "])
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=40, max_size=60)


def test_split_words_keeps_leading_and_drops_trailing_empty_strings(spark):
    words = evaluate(
        spark, split_words(col("value")), [" a  B ", "", "  ", "a\xa0b", None]
    )
    assert words == [["", "a", "B"], [""], [], ["a\xa0b"], None]


def test_tokenize_keeps_interior_empty_tokens(spark):
    tokens = evaluate(
        spark, tokenize(col("value")), [" A  b ", "", "\t ", "ΟΔΟΣ İ", None]
    )
    assert tokens == [["", "a", "", "b"], [""], [], ["οδος", "i̇"], None]


@given(TEXTS)
def test_tokenize_matches_mllib_tokenizer(spark, texts):
    # Java and Unicode apply different final-sigma lowercasing rules next to punctuation.
    lines_df = make_lines_df(spark, [text.replace("Σ", "S") for text in texts])
    tokenized_df = Tokenizer(inputCol="line", outputCol="expected").transform(lines_df)
    for tokens, expected in tokenized_df.select(
        tokenize(col("line")), "expected"
    ).collect():
        assert tokens == expected


def test_clean_text_strips_special_characters_before_removing_stop_words(spark):
    texts = [
        "The QUICK, brown fox!",
        "Don't e-mail a café 42 x",
        "It's a",
        "go go",
        "t.h.e\nend",
        None,
    ]
    expected = ["quick brown fox", "dont email caf 42", "", "go go", "end", None]
    register_text_cleaner(spark)
    assert evaluate(spark, clean_text("value"), texts) == expected
    assert evaluate(spark, expr("textCleaner(textCleaner(value))"), texts) == expected


@given(TEXTS)
def test_clean_text_matches_python_reference(spark, texts):
    def clean(text: str) -> str:
        words = re.sub(r"[^a-z0-9\t-\r ]", "", text.lower()).split()
        return " ".join(
            word for word in words if len(word) > 1 and word not in STOP_WORDS
        )

    assert evaluate(spark, clean_text("value"), texts) == [
        clean(text) for text in texts
    ]


def test_hash_buckets_match_murmur3(spark):
    expected = {"": 3420, "spark": 1526, "data": 991, "für": 2872}
    vectors = hash_terms(make_lines_df(spark, list(expected)), "line", 4096).collect()
    assert {row.line: row.features.entries[0]["index"] for row in vectors} == expected
    assert {token: hash_bucket(token, 4096) for token in expected} == expected


def test_split_record_matches_delimiters_left_to_right(spark):
    fields = evaluate(
        spark, split_record(col("value"), "::"), ["a:::", "a::::", "::a::::b", "::", ""]
    )
    assert fields == [["a", ":"], ["a"], ["", "a", "", "b"], [], [""]]


def test_format_plain_decimal_avoids_scientific_notation(spark):
    formatted = evaluate(
        spark,
        format_plain_decimal(col("value")),
        [4.0, 3.5, -1e7, 1.5e-7, 0.1 + 0.2, None],
        "double",
    )
    assert formatted == [
        "4.0",
        "3.5",
        "-10000000.0",
        "0.00000015",
        "0.30000000000000004",
        None,
    ]


def test_word_queries_include_all_file_types(spark, tmp_path):
    lines = [(1, "a.txt", "one"), (2, "notes.md", "one"), (3, "old/b.txt", "two")]
    lines_df = create_small_dataframe(
        spark, lines, "line_id bigint, file_path string, line string"
    )
    lines_df.write.parquet(f"{tmp_path}/text_lines.parquet")
    assert_same_rows(
        word_queries.split_words(spark, str(tmp_path)),
        [(1, 0, "one"), (2, 0, "one"), (3, 0, "two")],
    )
    assert_same_rows(
        word_queries.word_count(spark, str(tmp_path)), [("one", 2), ("two", 1)]
    )
