"""Test training and scoring shuffle volume when neither labels nor model can be broadcast. All posts are synthetic."""

import random
from functools import partial

import pytest

from tests.building import (
    StreamFeeder,
    at,
    make_dataframe,
    make_message,
    write_data_folder,
)
from tests.comparing import collect_rows
from tests.measuring import measured
from undertone.models import naive_bayes
from undertone.models.naive_bayes import NaiveBayes
from undertone.operators.word_table import WordTable
from undertone.plans import learning
from undertone.session import defaults
from undertone.sources import tables

FEATURES = "split(string(msg_value), ' ')"


def test_texts_are_shuffled_only_for_training(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_SMALLEST_SPLIT_BYTES", 0)
    rng = random.Random(2)
    messages = [
        make_message(offset, f"good http://{rng.randbytes(2500).hex()}")
        for offset in range(200)
    ]
    ratings = [("t", 0, offset, 1, "Positive", at()) for offset in range(30)]
    input_dir = write_data_folder(tmp_path, messages=messages, ratings=ratings)
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), measured(
        spark
    ) as metrics:
        predictions = learning.trained_polarity_model(spark, input_dir).collect()
    assert [row.polarity for row in predictions] == ["Positive"] * 200
    assert 0 < metrics.shuffled_bytes < 200 * 5000


def test_model_too_large_to_broadcast_joins_only_rare_features(
    spark, tmp_path, monkeypatch
):
    common_words = " ".join(f"word{i}" for i in range(40))
    texts = [*(f"{common_words} rare{i}" for i in range(300)), common_words, "", None]
    messages = [make_message(offset, text) for offset, text in enumerate(texts)]
    posts = make_dataframe(spark, "messages", messages)
    model = NaiveBayes.fit(
        posts.filter("msg_offset < 200"),
        FEATURES,
        "if(msg_offset % 3 = 0, 'Positive', 'Negative')",
    )
    expected = pytest.approx(
        dict(
            collect_rows(model.scorer(FEATURES)(posts).select("msg_offset", "log_odds"))
        ),
        abs=1e-9,
    )

    monkeypatch.setattr(naive_bayes, "WordTable", partial(WordTable, max_words=50))
    monkeypatch.setattr(naive_bayes, "COMMON_FEATURES", 50, raising=False)
    score = model.scorer(FEATURES)
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), measured(
        spark
    ) as metrics:
        assert (
            dict(collect_rows(score(posts).select("msg_offset", "log_odds")))
            == expected
        )
    assert 0 < metrics.shuffled_rows < 5 * len(texts)

    feeder = StreamFeeder(spark, tmp_path)
    feeder.deliver(*messages)
    feeder.schedule.append_to(
        score(feeder.stream).select("msg_offset", "log_odds"), f"{tmp_path}/out"
    ).awaitTermination()
    assert dict(collect_rows(spark.read.parquet(f"{tmp_path}/out"))) == expected


def test_model_saved_without_counts_still_scores(spark, tmp_path):
    make_dataframe(
        spark, "feature string, weight double", [(None, 0.5), ("bad", -2.0)]
    ).write.parquet(f"{tmp_path}/model")
    score = NaiveBayes.load(spark, f"{tmp_path}/model").scorer(FEATURES)
    assert (
        score(make_dataframe(spark, "messages", [make_message(0, "so bad")]))
        .first()
        .log_odds
        == -1.5
    )
