"""Test language identification: Viterbi decoding against brute force, and predictions on held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm import corpus
from undertone.llm import jobs, viterbi
from undertone.llm.language_id import LanguageIdentifier
from undertone.llm.viterbi import best_paths

# Syllables and function words for each synthetic test language.
LANGUAGES = {
    "aa": ("ta ri on el mu sa", "the of"),
    "bb": ("sch ung keit pf ü berg", "der und"),
    "cc": ("ра до ми сло вет ник", "и на"),
}


def generate_text(language, seed, n_words):
    return corpus.generate_prose(seed, n_words, *LANGUAGES[language]).rstrip(".")


def training_examples(spark):
    rows = [
        (i, generate_text(language, i, 80), language)
        for i, language in enumerate(list(LANGUAGES) * 20)
    ]
    rows += [(100, None, "aa"), (101, "qqq www", None), (102, "123", "no letters")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(training_examples(spark))


@pytest.mark.parametrize("penalty", [0, 1.5, 100])
@pytest.mark.parametrize("stretch", [1, 2, 500])
def test_viterbi_finds_optimal_path(monkeypatch, penalty, stretch):
    monkeypatch.setattr(viterbi, "SHORTEST_STRETCH", stretch)
    n_words = np.array([3, 0, 7, 1, 7, 2, 0])
    scores = np.random.default_rng(3).normal(0, 2, (n_words.sum(), 3))
    scores[4, :2] = scores[6, 2] = -np.inf
    offsets = np.cumsum(n_words)[:-1]
    for doc_scores, actual_path in zip(
        np.split(scores, offsets),
        np.split(best_paths(scores, n_words, penalty), offsets),
    ):
        path_scores = {
            path: sum(row[state] for row, state in zip(doc_scores, path))
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(doc_scores))
        }
        assert path_scores[tuple(actual_path)] == pytest.approx(
            max(path_scores.values())
        )


def reference_viterbi(scores, penalty):
    relative_scores = [np.zeros(scores.shape[1], scores.dtype)]
    path = []
    for row in scores:
        totals = row + np.maximum(relative_scores[-1], -penalty)
        relative_scores.append(totals - totals.max())
    for row in reversed(relative_scores[1:]):
        path.append(path[-1] if path and row[path[-1]] >= -penalty else row.argmax())
    return path[::-1]


@pytest.mark.parametrize("spread", [5, 0.01, 0], ids=["clear", "faint", "tied"])
def test_long_text_path_matches_unchunked_viterbi(spread):
    n_words = np.array([500, 10_000, 0, 501, 1, 1700])
    scores = (
        np.random.default_rng(4)
        .normal(0, spread, (n_words.sum(), 4))
        .astype(np.float32)
    )
    scores[502, 2] += 3
    scores[9000, 1:] = -np.inf
    expected = [
        state
        for doc_scores in np.split(scores, np.cumsum(n_words)[:-1])
        for state in reference_viterbi(doc_scores, 30)
    ]
    assert best_paths(scores, n_words, 30).tolist() == expected


def test_detects_spans_in_mixed_language_text(spark, identifier):
    segments = [("bb", 20), ("aa", 90), ("cc", 1), ("bb", 25)]
    texts = [
        generate_text(language, 504 + n_words, n_words)
        for language, n_words in segments
    ]
    row = identifier.predict(
        corpus.table(spark, [(1, "😀 " + ", ".join(texts))])
    ).first()
    actual_spans = [
        (span.lang, row.text[span.start : span.end]) for span in row.lang_spans
    ]
    assert actual_spans == [
        (language, text) for (language, _), text in zip(segments, texts)
    ]
    assert row.lang_pred == "aa" and 0.5 < row.score < 0.7


def test_high_penalty_suppresses_language_switch_unless_script_changes(
    spark, identifier
):
    base_text = generate_text("aa", 600, 40)
    docs = corpus.table(
        spark,
        [
            (1, f"{base_text} keitung {base_text}"),
            (2, f"{base_text} слово {base_text}"),
        ],
    )
    rows = identifier.predict(docs, switch_penalty=500).orderBy("doc_id").collect()
    assert [[span.lang for span in row.lang_spans] for row in rows] == [
        ["aa"],
        ["aa", "cc", "aa"],
    ]


def test_predict_handles_edge_case_rows(spark, identifier):
    documents = [
        *corpus.edge_case_documents(),
        (1, "12 + 3 😀 \u0301"),
        (2, "שלום"),
        (3, "SCHUNGKEIT"),
    ]
    rows = identifier.predict(
        corpus.with_extra_columns(corpus.table(spark, documents), "score")
    ).collect()
    assert identifier.languages == tuple(LANGUAGES) and len(rows) == len(documents)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1 and row.lang_spans
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])
    assert [row.lang_pred for row in rows if row.doc_id == 3] == ["bb"]
    corpus.assert_extra_columns_preserved(rows)
    assert (
        identifier.predict(corpus.invalid_utf8_documents(spark))
        .filter("lang_pred != 'und'")
        .count()
        == 2
    )
    assert (
        identifier.predict(corpus.table(spark, [(1, None)])).first().lang_pred == "und"
    )


def test_fit_with_no_examples_or_too_many_languages(spark):
    empty_df = training_examples(spark).limit(0)
    untrained = LanguageIdentifier.fit(empty_df)
    assert {
        row.lang_pred for row in untrained.predict(training_examples(spark)).collect()
    } == {"und"}
    assert untrained.predict(empty_df).collect() == []
    with pytest.raises(ValueError, match="more than 2"):
        LanguageIdentifier.fit(training_examples(spark), max_languages=2)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = training_examples(spark).selectExpr(
        "doc_id", "text", f"if({jobs.HELD_OUT}, 'leaked', lang) AS lang"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        jobs.document_languages(spark, str(tmp_path)).filter("doc_id < 100").collect()
    )
    assert all(
        row.lang_pred == list(LANGUAGES)[row.doc_id % 3] for row in rows
    ) and any(row.held_out for row in rows)


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    predictions_df = (
        jobs.document_languages(spark, data_dir).filter("held_out").join(docs, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
