"""Tests for spelling correction using hand-computed rows, a brute-force search and typos injected into clean posts."""

import random
import re
from collections import Counter
from string import ascii_lowercase

import pytest

from tests.building import StreamFeeder, make_dataframe, make_message, write_data_folder
from undertone.operators import spelling
from undertone.operators.preprocess import decode
from undertone.plans import labelling, words
from undertone.plans.inputs import JobInputs

# The misspellings in this file are intentional, synthetic test data.
POSTS = ["the cable is good", "cable table table table", "gold"]
COMMENTS = [
    (1, "So BAAAAAD!"),
    (2, "guly phnoe"),
    (3, "nevr goof"),
    (4, "slkow fable"),
    (5, "gold qwerty"),
    (6, "guly phnoe"),
    (7, None),
    (8, ""),
    (2**40, "b" + "a" * 100_000 + "d " + "xy" * 50_000),
    (9, "phone phone ugly"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    posts = [make_message(offset, text) for offset, text in enumerate(POSTS)]
    return write_data_folder(
        tmp_path_factory.mktemp("spelling"), messages=posts, comments=COMMENTS
    )


def collect_corrections(spark, observed_counts, reference_counts, lists):
    count_dfs = (
        make_dataframe(spark, "word string, n long", counts.items())
        for counts in (observed_counts, reference_counts)
    )
    return {
        row.word: row.correction
        for row in spelling.find_corrections(*count_dfs, lists).collect()
    }


def add_typo(word, rng):
    i = rng.randrange(len(word) - 1)
    letter = rng.choice(ascii_lowercase)
    edits = [
        word[i] * 4 + word[i + 1],
        word[i + 1],
        word[i + 1] + word[i],
        letter + word[i + 1],
    ]
    return (
        word[:i] + rng.choice([*edits, word[i] + letter + word[i + 1]]) + word[i + 2 :]
    )


def test_corrects_each_typo_type(spark, folder):
    assert sorted(map(tuple, words.spelling_corrections(spark, folder).collect())) == [
        ("b" + "a" * 100_000 + "d", 1, "bad", "stretched"),
        ("baaaaad", 1, "bad", "stretched"),
        ("fable", 1, "table", "replaced"),
        ("goof", 1, "good", "replaced"),
        ("guly", 2, "ugly", "swapped"),
        ("nevr", 1, "never", "lost"),
        ("phnoe", 2, "phone", "swapped"),
        ("slkow", 1, "slow", "added"),
    ]


def test_corrections_change_labels(spark, folder):
    rows = labelling.label_respelt_comments(spark, folder).collect()
    assert sorted(
        (row.comment_id, row.n_respelt, row.typed_polarity, row.polarity)
        for row in rows
    ) == [
        (1, 1, "Positive", "Negative"),
        (2, 2, "Positive", "Negative"),
        (3, 2, "Positive", "Negative"),
        (4, 2, "Positive", "Negative"),
        (5, 0, "Positive", "Positive"),
        (6, 2, "Positive", "Negative"),
        (7, None, None, None),
        (8, 0, "Positive", "Positive"),
        (9, 0, "Negative", "Negative"),
        (2**40, 1, "Positive", "Negative"),
    ]


def test_word_more_frequent_than_candidate_is_not_corrected(spark, lists):
    assert collect_corrections(
        spark, {"fable": 4, "tabel": 3}, {"table": 3}, lists
    ) == {"tabel": "table"}


def test_applies_corrections_to_stream(spark, tmp_path):
    feed = StreamFeeder(spark, tmp_path)
    corrections = make_dataframe(
        spark, "word string, correction string", [("guly", "ugly")]
    )
    feed.deliver(make_message(0, "GULY phone, guly box"))
    corrected_df = spelling.apply_corrections(decode(feed.stream), corrections).select(
        "respelt_text", "n_respelt"
    )
    feed.schedule.append_to(corrected_df, f"{tmp_path}/out").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [
        ("ugly phone ugly box", 2)
    ]


def test_join_matches_brute_force_search(spark, lists):
    rng = random.Random(1)
    # The small alphabet gives most words several correction candidates. None is close to a word in the word lists.
    observed, reference = (
        Counter("".join(rng.choices("jqz", k=rng.randint(3, 7))) for _ in range(400))
        for _ in range(2)
    )
    counts = observed + reference

    def generate_deletions(word):
        return {word[:i] + word[i + 1 :] for i in range(len(word))}

    def generate_candidates(word):
        collapsed = re.sub(r"(.)\1+", r"\1", word)
        matches = sorted(
            (-counts[candidate], candidate)
            for candidate in reference
            if re.sub(r"(.)\1+", r"\1", candidate) == collapsed
        )
        yield from (
            (26, candidate)
            for _, candidate in matches[:1]
            if len(candidate) < len(word)
        )
        transpositions = {
            word[:i] + word[i + 1] + word[i] + word[i + 2 :]
            for i in range(len(word) - 1)
        }
        for candidate in reference:
            if candidate in transpositions or word in generate_deletions(candidate):
                yield 26, candidate
            if (
                candidate in generate_deletions(word)
                or len(candidate) == len(word)
                and sum(map(str.__ne__, candidate, word)) == 1
            ):
                yield 1, candidate

    ranked = {
        word: sorted(
            (-weight * counts[candidate], candidate)
            for weight, candidate in generate_candidates(word)
        )
        for word in observed
    }
    best_matches = {
        word: candidates[0][1]
        for word, candidates in ranked.items()
        if candidates and word not in reference
    }
    expected = {
        word: candidate
        for word, candidate in best_matches.items()
        if counts[candidate] >= counts[word]
    }
    assert (
        len(expected) > 100
        and collect_corrections(spark, observed, reference, lists) == expected
    )


def test_corrects_typos_injected_into_held_out_posts(spark, data_dir):
    inputs = JobInputs(spark, data_dir)
    rng = random.Random(2)
    reference, held_out = (
        Counter(
            dict(
                spelling.count_words(
                    decode(inputs.messages().filter(predicate)), "raw_text"
                ).collect()
            )
        )
        for predicate in (
            "pmod(hash(msg_offset), 4) > 0",
            "pmod(hash(msg_offset), 4) = 0",
        )
    )
    sampled_words = rng.sample(
        [word for word in sorted(held_out.elements()) if len(word) > 3], 2000
    )
    injected = [
        (typo, word) for word in sampled_words if (typo := add_typo(word, rng)) != word
    ]
    corrections = collect_corrections(
        spark, held_out + Counter(typo for typo, _ in injected), reference, inputs.lists
    )
    assert sum(corrections.get(typo) == word for typo, word in injected) > 0.95 * len(
        injected
    )
    assert (
        sum(n for word, n in held_out.items() if word in corrections)
        < 0.005 * held_out.total()
    )
