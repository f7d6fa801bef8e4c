"""Test the quality rules against SQL and known examples, and the classifier against held-out labels."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql
from tests.llm import corpus
from undertone.llm import jobs
from undertone.llm.network import Network, fit_temperature
from undertone.llm.quality_classifier import (
    QualityClassifier,
    word_slots,
    build_word_vectors,
)
from undertone.llm.quality_rules import Rule, apply_rules, filter_by_rules
from undertone.llm.statements import RULE_VERDICTS_SQL

CLEAN_TEXT = corpus.generate_prose(1, 100)
# Synthetic low-quality texts, keyed by the single rule that each one fails.
LOW_QUALITY_TEXTS = {
    "length": corpus.generate_prose(2, 49),
    "repeated_words": f"{CLEAN_TEXT} {corpus.generate_prose(1, 40)}",
    "word_length": " ".join(
        word * 3 if len(word) > 4 else word for word in CLEAN_TEXT.split()
    ),
    "symbols": CLEAN_TEXT + "#" * 11,
    "stop_words": corpus.generate_prose(3, 100, glue="ak ok uk"),
    "letters": CLEAN_TEXT + "".join(f" {number}" for number in range(1000, 1026)),
    "repeated_lines": CLEAN_TEXT + "\nagain" * 4,
    "bullet_lines": f" • {CLEAN_TEXT}",
    "ellipsis_lines": f"{CLEAN_TEXT}… ",
}


def test_text_statistics_match_known_counts(spark):
    text = "a b c a b c d\n \nThe <é>\x0b#1...\nThe <é>\x0b#1...\n- x x x x"
    row = apply_rules(corpus.table(spark, [(1, text)])).first()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_stop_words,
        row.n_letter_words,
    ) == (18, 34, 6, 4, 15)
    assert (row.n_lines, row.n_dup_lines, row.n_bullet_lines, row.n_ellipsis_lines) == (
        4,
        1,
        1,
        2,
    )
    assert row.n_repeat_words == 16


def test_each_rule_rejects_only_its_low_quality_example(spark):
    passing_texts = [CLEAN_TEXT, corpus.generate_prose(2, 50), CLEAN_TEXT + "#" * 10]
    docs = corpus.table(spark, enumerate([*LOW_QUALITY_TEXTS.values(), *passing_texts]))
    rows = (
        apply_rules(corpus.with_extra_columns(docs, "kept", "n_words"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in rows] == [
        [name] for name in LOW_QUALITY_TEXTS
    ] + [[]] * 3
    assert sorted(row.text for row in filter_by_rules(docs).collect()) == sorted(
        passing_texts
    )
    corpus.assert_extra_columns_preserved(rows)


def test_rules_and_stop_words_are_configurable(spark):
    docs = corpus.table(
        spark, [(1, "och så"), (2, "the end"), (3, None)]
    ).withColumnRenamed("text", "body")
    rule = Rule("it's swedish", "n_stop_words", per="n_words", at_least=0.5)
    assert sorted(
        row.doc_id
        for row in filter_by_rules(docs, [rule], ["och"], text="body").collect()
    ) == [1, 3]
    assert filter_by_rules(docs, [], [], text="body").count() == 3
    with pytest.raises(ValueError, match="n_vowels"):
        apply_rules(docs, [Rule("vowels", "n_vowels")], text="body")


def test_rules_match_sql(spark, data_dir, tmp_path):
    documents = [*corpus.edge_case_documents(), *enumerate(LOW_QUALITY_TEXTS.values())]
    pq.write_table(
        corpus.table(spark, documents).toArrow(), tmp_path / "documents.parquet"
    )
    for input_dir in (data_dir, str(tmp_path)):
        assert_matches_sql(
            jobs.rule_verdicts(spark, input_dir), RULE_VERDICTS_SQL, input_dir
        )


def test_rules_run_as_single_native_projection(spark, data_dir):
    result_df = apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Generate"))
    assert plan.count("regexp_extract_all(lambda given") == 2
    assert apply_rules(corpus.table(spark, [])).count() == 0
    assert [
        row.n_words
        for row in apply_rules(corpus.invalid_utf8_documents(spark)).collect()
    ] == [180, 180]


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(float)
    probabilities = Network.fit(inputs[:2000], labels[:2000]).probabilities(
        inputs[2000:]
    )
    assert np.mean((probabilities >= 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_words_with_same_context_get_same_vector(spark):
    vectors = build_word_vectors(
        corpus.table(
            spark, enumerate(["a cat sleeps", "a dog sleeps", "the rain falls"])
        )
    )
    cat, dog, rain = vectors[word_slots(b"cat dog rain")]
    assert cat @ dog == pytest.approx(1) and cat @ rain < 0.6


def test_classifier_on_held_out_sample_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        jobs.quality_scores(spark, data_dir)
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            > 0.85
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.04


def test_classifier_ignores_held_out_labels_and_scores_edge_cases(spark, tmp_path):
    # Every other document is synthetic low-quality text.
    documents = [
        (i, corpus.generate_prose(i, 80).replace(" ", "$$ " if i % 2 else " "))
        for i in range(90)
    ]
    docs = corpus.with_extra_columns(
        corpus.table(spark, documents + corpus.edge_case_documents()), "score"
    )
    scores = []
    for name, held_out_label in (("true", "1 - doc_id % 2"), ("false", "doc_id % 2")):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels = spark.range(90).toDF("doc_id")
        labels = labels.selectExpr(
            "doc_id",
            f"if({jobs.HELD_OUT}, {held_out_label}, 1 - doc_id % 2) AS quality",
        )
        edge_case_labels = spark.sql(
            "VALUES (NULL, 1), (2, NULL), (4, 1), (4, 7), (77777, 0)"
        )
        labels.union(edge_case_labels).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        scores.append(
            sorted(jobs.quality_scores(spark, f"{tmp_path}/{name}").collect(), key=repr)
        )
    assert scores[0] == scores[1] and len(scores[0]) == docs.count()
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in scores[0])
    assert all(
        row.predicted == 1 - row.doc_id % 2
        for row in scores[0]
        if row.doc_id in range(90)
    )


def test_classifier_without_training_data_returns_neutral_scores(spark):
    empty_df = corpus.table(spark, [])
    classifier = QualityClassifier.fit(
        empty_df, empty_df.selectExpr("doc_id", "1 AS quality")
    )
    assert [
        row.score
        for row in classifier.score(corpus.invalid_utf8_documents(spark)).collect()
    ] == [0.5, 0.5]
    assert classifier.score(empty_df).collect() == []
