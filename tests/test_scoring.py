"""Tests of lemmatization, scoring rules, raw-text scoring and pluggable scorers."""

import random

import pytest
from pyspark.errors import PythonException

from tests import by_hand
from tests.awkward_data import WORDS
from tests.building import (
    SMALL_WORD_LISTS,
    at,
    make_dataframe,
    make_word_lists,
    texts,
    write_data_folder,
)
from tests.comparing import assert_rows_equal, collect_rows
from undertone.operators import scorers, scoring, word_lists, word_table
from undertone.operators.lexicon_edits import scorer_as_of
from undertone.operators.preprocess import clean_texts, lemmatize
from undertone.operators.raw_scoring import score_raw
from undertone.operators.word_lists import WordLists


def test_scores_known_examples(spark, lists):
    cases = [
        ("love this phone, happy", 0.8176, "Positive"),
        ("This is not good", 0.4588, "Positive"),
        ("It isn't bad", -0.5423, "Negative"),
        ("dont like", -0.2755, "Negative"),
        ("really good", 0.5095, "Positive"),
        ("never really good", -0.4013, "Negative"),
        ("at least good", -0.357, "Negative"),
        ("Gonna have problems", -0.3612, "Negative"),
        ("never xes xes xes good", -0.357, "Negative"),
        ("one two bad ass", -0.25, "Negative"),
        ("good ugly", 0.0, "Positive"),
        ("", 0.0, "Positive"),
        (None, None, None),
    ]
    labelled = scoring.label_texts(texts(spark, [case[0] for case in cases]), lists)
    assert_rows_equal(labelled.select("raw_text", "compound", "polarity"), cases)


def test_lemmatizes_known_examples(spark, lists):
    post = "problems boxes parties wolves women geese glasses loved zzzs loves boxen xes wanna"
    actual = lemmatize(
        clean_texts(texts(spark, [post, "", None]), lists), lists
    ).selectExpr("array_join(lemmas, ' ')", "n_changed")
    assert_rows_equal(
        actual,
        [
            (
                "problem box party wolf woman goose glass loved zzzs loves box x wan na",
                9,
            ),
            ("", 0),
            (None, None),
        ],
    )


def test_random_text_scores_match_reference_implementation(spark, lists):
    rng = random.Random(1)
    samples = [
        " ".join(rng.choices([*WORDS, "at", "q", "least", "very"], k=rng.randrange(12)))
        for _ in range(5000)
    ]
    labelled = scoring.label_stored_text(
        texts(spark, samples, "cleaned_text").repartition(3), lists
    )
    assert_rows_equal(
        labelled.select("cleaned_text", "compound"),
        [(text, by_hand.compound(text)) for text in samples],
    )


def test_long_text_is_scored_without_truncation(spark, lists):
    post = "good ugly " * 100_000 + "https://" + "x" * 200_000 + " bad"
    assert_rows_equal(
        scoring.label_texts(texts(spark, [post]), lists).select("compound"),
        [(-0.5423,)],
    )


def test_computes_sentiment_proportions(spark, lists):
    scores = scoring.score(
        clean_texts(texts(spark, ["good phone bad plain xes", "", None]), lists), lists
    )
    assert_rows_equal(
        scores.select("neg", "neu", "pos"),
        [(3.5 / 8.5, 2 / 8.5, 3 / 8.5), (0.0, 0.0, 0.0), (None,) * 3],
    )


def test_join_fallback_for_large_word_lists_gives_same_labels(
    spark, lists, monkeypatch
):
    rng = random.Random(2)
    posts = texts(
        spark,
        [
            None,
            "",
            "the",
            "good",
            "good",
            *(" ".join(rng.choices(WORDS, k=9)) for _ in range(200)),
        ],
    )
    expected = collect_rows(scoring.label_texts(posts, lists))
    monkeypatch.setattr(word_table, "MAX_SHIPPED_BYTES", 0)
    monkeypatch.setattr(word_lists, "MAX_LISTED_STOP_WORDS", 0)
    fallback_lists = make_word_lists(spark)
    assert not fallback_lists.terms.is_shipped
    assert_rows_equal(scoring.label_texts(posts, fallback_lists), expected)


def test_word_list_cache_is_invalidated_on_file_change(spark, tmp_path):
    input_dir = write_data_folder(tmp_path)
    assert WordLists.read(spark, input_dir) is WordLists.read(spark, input_dir)
    assert (
        scoring.label_texts(texts(spark, ["good"]), WordLists.read(spark, input_dir))
        .first()
        .polarity
        == "Positive"
    )
    write_data_folder(
        tmp_path, lexicon=[*SMALL_WORD_LISTS["lexicon"], (99, "good", -1.0)]
    )
    assert (
        scoring.label_texts(texts(spark, ["good"]), WordLists.read(spark, input_dir))
        .first()
        .polarity
        == "Negative"
    )


def test_scores_posts_with_lexicon_as_of_message_time(spark, lists):
    edits = [
        (2, "never", at(10), 1.0),
        (1, "never", at(10), -4.0),
        (0, "never", at(20), None),
        (3, "good", at(30), None),
    ]
    posts = make_dataframe(
        spark,
        "raw_text string, msg_time timestamp",
        [("never good", at(minute)) for minute in (9, 10, 20, 30)],
    )
    labelled = scorer_as_of(lists, make_dataframe(spark, "lexicon_edits", edits))(
        clean_texts(posts, lists)
    )
    expected = {9: -1.48, 10: 3.0, 20: -1.48, 30: 0.0}
    assert_rows_equal(
        labelled.select("msg_time", "compound"),
        [(at(m), by_hand.normalize_score(s)) for m, s in expected.items()],
    )


def test_applies_raw_text_scoring_rules(spark, lists):
    valence_sums = {
        "This is good.": 2.0,
        "This is not good": -1.48,
        "It isn’t bad": 1.85,
        "This is GOOD": 2.733,
        "THIS IS GOOD": 2.0,
        "This is REALLY bad": -2.5 - 0.293 - 0.733,
        "good!!": 2 + 2 * 0.292,
        "bad!!!!!!": -2.5 - 4 * 0.292,
        "good?": 2.0,
        "good??": 2.36,
        "good?????": 2.96,
        "phone!!!": 0.0,
        "phone :) :D": 4.4,
        "good phone but slow": 1.0 - 1.5,
        "kind of good": 2 - 0.293,
        "kind phone": 2.4,
        "never so good": 3.0,
        "at least good": 2.0,
        "the least good": -1.48,
        "yeah, right": -2.0,
        '"#good"': 2.0,
        "": 0.0,
    }
    scored = score_raw(texts(spark, [*valence_sums, None]), lists)
    expected = [
        (post, by_hand.normalize_score(total)) for post, total in valence_sums.items()
    ]
    assert_rows_equal(scored.select("raw_text", "compound"), [*expected, (None, None)])
    assert scored.filter("raw_text != '' AND abs(neg + neu + pos - 1) > 1e-9").isEmpty()


def test_python_scorer_receives_empty_strings_but_not_nulls(spark, lists):
    scorer = scorers.python_scorer(
        lambda batch: (f"<{text.upper()}>" for text in batch)
    )
    labelled = scorer(
        clean_texts(
            texts(spark, [None, "good one", "", None, "bad"]).repartition(2), lists
        )
    )
    assert_rows_equal(
        labelled.select("id", "polarity"),
        enumerate([None, "<GOOD ONE>", "<>", None, "<BAD>"]),
    )


@pytest.mark.parametrize("answer", [["a"], ["a", "b", "c"], ["a", None], "ab", None])
def test_python_scorer_must_return_one_label_per_text(spark, lists, answer):
    posts = clean_texts(texts(spark, ["good", "bad"]).repartition(1), lists)
    with pytest.raises(PythonException, match="exactly one label per text"):
        scorers.python_scorer(lambda _batch: answer)(posts).collect()


@pytest.mark.parametrize("max_words", [1000, 1])
def test_word_vote_labels_are_independent_of_lexicon_size_limit(
    spark, lists, max_words
):
    posts = clean_texts(
        texts(spark, ["love slow slow", "faint bad", "problems", "", None]), lists
    )
    labelled = scorers.word_vote_scorer(lists, max_words)(posts)
    assert_rows_equal(
        labelled.select("id", "polarity"),
        enumerate(["Negative", "Positive", "Positive", "Positive", None]),
    )
    assert "label_batch" in labelled._jdf.queryExecution().optimizedPlan().toString()
