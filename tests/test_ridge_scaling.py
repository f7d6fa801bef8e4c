"""Tests of the ridge solver on synthetic posts that span multiple batches."""

import numpy as np
import pytest

from tests.building import make_dataframe
from tests.comparing import collect_rows
from tests.measuring import measured
from undertone.models import ridge


def test_solver_iterations_do_not_shuffle_posts(spark, monkeypatch):
    monkeypatch.setattr(ridge, "LOT_USES", 1000)
    rng = np.random.default_rng(7)
    features = rng.random((600, 12)) < 0.4
    targets = rng.choice([-1, 1], 600)
    examples = [
        (
            [str(lemma) for lemma in np.flatnonzero(row)],
            "Positive" if target > 0 else "Negative",
        )
        for row, target in zip(features, targets)
    ]
    with measured(spark) as metrics:
        weights_df = ridge.learn_weights(
            make_dataframe(spark, "lemmas array<string>, verdict string", examples)
        )
        weights = dict(collect_rows(weights_df.selectExpr("int(lemma)", "weight")))
    expected = np.linalg.solve(
        features.T @ features.astype(float) + 10 * np.eye(12), features.T @ targets
    )
    assert weights == pytest.approx(dict(enumerate(expected)), abs=0.002)
    assert features.sum() <= metrics.shuffled_rows < 3 * features.sum()


@pytest.mark.parametrize("examples", [[], [(["rare"], "Positive"), (None, "Negative")]])
def test_returns_no_weights_without_frequent_lemmas(spark, examples):
    assert ridge.learn_weights(
        make_dataframe(spark, "lemmas array<string>, verdict string", examples)
    ).isEmpty()
