"""Tests for decoding and cleaning text and extracting entities from posts."""

import sys
import unicodedata
from functools import reduce

from hypothesis import given
from hypothesis import strategies as st

from tests import by_hand
from tests.building import at, make_dataframe, texts
from tests.comparing import assert_rows_equal, collect_rows
from undertone.functions import posts, text, times
from undertone.functions.sql import string_literal
from undertone.operators.preprocess import clean_texts, with_timestamp
from undertone.operators.word_lists import WordLists

# Synthetic posts: (raw text, normalized text, text after removing Spark's English stop words).
CASES = [
    (
        "RT @fan_1: I LOVE this phone!!! https://t.example/Ab1 #Happy",
        "love this phone happy",
        "love phone happy",
    ),
    ("This is not good", "this not good", "good"),
    ("I don't like it", "don like", "like"),
    ("I dont like it", "dont like", "dont like"),
    ("It isn't bad", "isn bad", "isn bad"),
    ("Café naïve résumé", "cafe nai sume", "cafe nai sume"),
    ("mail bob@example.com now", "mail bob com now", "mail bob com"),
    ("https://x.co/@user/status/123", "status", "status"),
    ("HTTP://X.CO/a www.site.com", "www site com", "www site com"),
    ("gr8 2day covid19", "day covid", "day covid"),
    ("good good BAD", "good good bad", "good good bad"),
    ("😀 :) ok", "", ""),
    ("", "", ""),
    ("the and this", "the and this", ""),
    ("fish &amp; chips", "fish amp chips", "fish amp chips"),
    ('good\nbad, "ugly"', "good bad ugly", "good bad ugly"),
    ("https://x.co/cafébar good", "bar good", "bar good"),
    ("very good but slow", "very good but slow", "good slow"),
    ("Gonna have problems", "gonna have problems", "gonna problems"),
    ("\u212aelvin \u0130stanbul \uff27ood", "kelvin stanbul ood", "kelvin stanbul ood"),
    (None, None, None),
]

FRAGMENTS = st.sampled_from(
    [
        "http://",
        "HTTPS://",
        "@",
        "_",
        "abc",
        "De",
        "é",
        "\u212a",
        "\u037e",
        " ",
        "\x0b",
        "\x1c",
    ]
)
MESSY_TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=30, max_size=60
)
# Deliberately corrupt input, generated from the boundary values of UTF-8's byte ranges.
MALFORMED_UTF8 = st.lists(
    st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff")
).map(bytes)


def test_cleaning_matches_expected_output(spark):
    cleaned_df = clean_texts(
        texts(spark, [case[0] for case in CASES]), WordLists.of(spark)
    )
    assert_rows_equal(
        cleaned_df.select("raw_text", text.clean_text("raw_text"), "cleaned_text"),
        CASES,
    )


@given(MESSY_TEXTS)
def test_cleaning_matches_composed_steps_and_is_idempotent(spark, values):
    steps = [
        text.fold_ascii,
        text.strip_mentions,
        text.strip_urls,
        text.keep_letters,
        text.drop_short_words,
    ]
    stepwise = text.squeeze_spaces(
        reduce(lambda acc, step: step(acc), steps, "raw_text")
    )
    cleaned_df = texts(spark, values).select(
        "id", text.clean_text("raw_text").alias("plain"), stepwise.alias("stepwise")
    )
    expected = [
        (row_id, *[by_hand.plain_text(value)] * 3)
        for row_id, value in enumerate(values)
    ]
    assert_rows_equal(
        cleaned_df.withColumn("twice", text.clean_text("plain")), expected
    )


def test_ascii_folding_matches_unicode_normalization_for_every_character(spark):
    assigned_chars = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn", "Co")
    ]
    values = [
        " ".join(f"ab{char}cd" for char in assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]
    assert_rows_equal(
        texts(spark, values).select("id", text.clean_text("raw_text")),
        enumerate(map(by_hand.plain_text, values)),
    )


@given(st.lists(MALFORMED_UTF8, min_size=50))
def test_decoding_replaces_each_malformed_sequence(spark, values):
    decoded_df = make_dataframe(spark, "id int, data binary", enumerate(values)).select(
        "id", text.decode_utf8("data")
    )
    assert_rows_equal(
        decoded_df, enumerate(value.decode(errors="replace") for value in values)
    )


def test_tokenizes_removes_stop_words_and_joins_tokens(spark):
    filtered_tokens = text.remove_stop_words(text.tokenize("raw_text"), ["the", "AND"])
    result = texts(spark, [" The cat  and a cat ", "", None]).select(
        "id", text.join_tokens(filtered_tokens)
    )
    assert_rows_equal(result, [(0, "cat a cat"), (1, ""), (2, None)])


def test_processing_timestamp_is_same_for_all_rows(spark):
    assert (
        with_timestamp(spark.range(0, 100, 1, 4))
        .select("stamped_at")
        .distinct()
        .count()
        == 1
    )


def test_extracts_addressee_hashtags_mentions_and_link_hosts(spark):
    post = "@Ann_1: a#Go#go #café x@bob http://https://WWW.www.A.example../x HTTP://... www.bare.example"
    exprs = [
        extract("raw_text")
        for extract in (
            posts.addressee,
            posts.hashtags,
            posts.mentions,
            posts.link_hosts,
        )
    ]
    result = collect_rows(texts(spark, [post]).selectExpr(*exprs))
    assert result == [
        ("ann_1", ["go", "caf"], ["ann_1", "bob"], ["https", "www.a.example"])
    ]


def test_sql_string_literals_round_trip(spark):
    values = [
        "it's",
        "\\",
        "\\%_",
        "\\u0041",
        "${spark.app.name}",
        "{x}",
        "a\nb",
        "--",
        "😀",
        "",
    ]
    assert collect_rows(spark.range(1).selectExpr(*map(string_literal, values))) == [
        tuple(values)
    ]


def test_digest_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("-", "a"),
        ("1:a", ""),
        (None, None),
    ]
    assert make_dataframe(spark, "a string, b string", pairs).selectExpr(
        posts.digest("a", "b")
    ).distinct().count() == len(pairs)


def test_date_functions_use_utc_including_pre_epoch(spark):
    timestamps = [
        at(microseconds=-1),
        at().replace(year=1969, microsecond=250_000),
        at(-1).replace(year=1969),
        None,
    ]
    result = make_dataframe(spark, "t timestamp", zip(timestamps)).selectExpr(
        "t", times.utc_date("t"), times.format_utc("t")
    )
    assert_rows_equal(
        result,
        [
            (t, t and t.date(), t and f"{t.isoformat(timespec='microseconds')}Z")
            for t in timestamps
        ],
    )
