"""Tests of the physical plan properties that performance at scale depends on."""

import re

import pytest

from undertone.plans.catalog import JOBS
from undertone.plans.inputs import JobInputs
from undertone.sources import files


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    monkeypatch.setattr(files, "size", lambda _spark, _path: 1 << 40)


def _executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "label_posts",
        "label_documents",
        "sentiment_scores",
        "word_valences",
        "lemmatize_posts",
        "raw_text_sentiment",
    ],
)
def test_scoring_plan_has_no_shuffle_or_python_udf(spark, data_dir, name):
    assert not re.search(
        "Exchange|Python|Pandas", _executed_plan(JOBS[name](spark, data_dir))
    )


def test_filters_are_pushed_down_without_scoring_twice(spark, data_dir):
    posts = JobInputs(spark, data_dir).labelled_posts()
    plan = _executed_plan(
        posts.where("polarity = 'Negative' AND topic = 'x'").select("msg_offset")
    )
    assert "EqualTo(topic,x)" in plan
    assert "ReadSchema: struct<topic:string,msg_offset:bigint,msg_value:binary>" in plan
    assert plan.count("[a-z][a-z][a-z]+") == 1


@pytest.mark.parametrize(
    "name", ["extreme_posts", "polarity_phrases", "sentiment_drivers", "trending_words"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, data_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial", _executed_plan(JOBS[name](spark, data_dir))
    )
