"""Test reports against small datasets with hand-computed expected results."""

from tests.building import at, make_message, write_data_folder
from tests.comparing import assert_rows_equal
from undertone.plans import archives, labelling, quality


def _ratings(offset: int, *votes: tuple[int, str | None]) -> list[tuple]:
    return [("t", 0, offset, rater, rating, at()) for rater, rating in votes]


def test_rater_agreement(spark, tmp_path):
    ratings = [
        # For raters 1 and 2, the other raters are tied. Rater 3 disagrees with the majority.
        *_ratings(0, (1, "Positive"), (2, "Positive"), (3, "Negative")),
        # Duplicate ratings count as one vote. Ratings other than Positive or Negative are ignored.
        *_ratings(1, (1, "Negative"), (1, "Negative"), (2, "Negative"), (3, "Neutral")),
        # Rater 1 gave conflicting ratings, so only rater 2 has a valid vote.
        *_ratings(2, (1, "Positive"), (1, "Negative"), (2, "Positive"), (4, None)),
    ]
    report = quality.rater_agreement(
        spark, write_data_folder(tmp_path, ratings=ratings)
    )
    assert_rows_equal(
        report, [(1, 2, 1 / 2, 1, 1.0), (2, 3, 1 / 3, 1, 1.0), (3, 1, 1.0, 1, 0.0)]
    )


def test_replay_adjusted_counts(spark, tmp_path):
    first = ("a", "a", at(1), "Positive")
    second = ("b", "b", at(1), "Positive")
    later = ("a", "a", at(6), "Negative")
    files = {
        1: [first, first, second],
        2: [first, first, second],
        3: [first],
        4: [later, ("c", "c", None, "Negative")],
    }
    data_dir = write_data_folder(
        tmp_path,
        scored_posts=[(file, *row) for file, rows in files.items() for row in rows],
    )
    assert_rows_equal(
        archives.replay_adjusted_counts(spark, data_dir),
        [(at(), "Positive", 7, 3), (at(5), "Negative", 1, 1)],
    )


def test_attach_scores(spark, tmp_path):
    messages = [
        make_message(0, "good"),
        make_message(0, "bad", partition=1),
        make_message(1, None),
        make_message(2, "good", key=None),
    ]
    scored = labelling.attach_scores(
        spark, write_data_folder(tmp_path, messages=messages)
    )
    assert_rows_equal(
        scored.select("partition_id", "msg_offset", "key_text", "raw_text", "compound"),
        [
            (0, 0, "ann", "good", 0.4588),
            (1, 0, "ann", "bad", -0.5423),
            (0, 1, "ann", None, None),
            (0, 2, None, "good", 0.4588),
        ],
    )


def test_raw_scorer_accuracy(spark, tmp_path):
    labelled_texts = [
        ("good", "Positive"),
        ("not good", "Negative"),
        ("isn't good", "Negative"),
        ("not bad", "Negative"),
        ("chips", "Negative"),
        ("slow", "Positive"),
    ]
    messages = [
        make_message(offset, text) for offset, (text, _) in enumerate(labelled_texts)
    ] + [make_message(9, "bad")]
    ratings = [
        row
        for offset, (_, label) in enumerate(labelled_texts)
        for row in _ratings(offset, (1, label))
    ]
    report = quality.raw_scorer_accuracy(
        spark, write_data_folder(tmp_path, messages=messages, ratings=ratings)
    )
    assert_rows_equal(report, [("t", 1, 2, 2, 1, 3 / 6, 2 / 3, 2 / 4)])
