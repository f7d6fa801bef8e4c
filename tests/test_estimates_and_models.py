"""Tests of approximate jobs: estimates are checked against exact values, and models against held-out data."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.building import at, make_dataframe, make_message, texts, write_data_folder
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from undertone.functions.posts import POSITION_COLUMNS
from undertone.models import classifier, forecast, ridge, themes, word_vectors
from undertone.operators.preprocess import clean_texts
from undertone.operators.scoring import label_texts
from undertone.operators.topic_reports import QUANTILES
from undertone.operators.vocabulary import count_lemma_bigrams
from undertone.plans import labelling, learning, reports, sql, streams, words


@pytest.fixture(scope="module")
def posts(data_dir):
    query = """SELECT topic, partition_id, msg_offset, post_day::VARCHAR AS post_day,
        author, compound, polarity, verdict
        FROM $posts LEFT JOIN $verdicts USING (topic, partition_id, msg_offset)"""
    return run_sql(sql.expand_placeholders(query), data_dir).to_pandas()


def _join_with_posts(posts, result):
    return (
        result.toArrow()
        .to_pandas()
        .merge(posts, on=list(POSITION_COLUMNS), suffixes=("", "_known"))
    )


def test_approx_author_reach_is_within_tolerance(spark, data_dir, posts):
    estimates = collect_rows(reports.approx_author_reach(spark, data_dir))
    assert len(estimates) > 50
    for topic, polarity, span, n_posts, approx_authors in estimates:
        in_span = (posts.post_day == span) | (span == "all")
        authors = posts.author[
            (posts.topic == topic) & (posts.polarity == polarity) & in_span
        ]
        assert n_posts == authors.count()
        assert approx_authors == pytest.approx(authors.nunique(), rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, posts):
    for topic, day, n_posts, *estimates in collect_rows(
        reports.approx_compound_quantiles(spark, data_dir)
    ):
        scores = np.sort(
            posts.compound[(posts.topic == topic) & (posts.post_day == str(day))]
        )
        assert n_posts == len(scores)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert (
                abs(np.flatnonzero(scores == estimate) + 1 - quantile * n_posts).min()
                <= 0.01 * n_posts + 1
            )


def test_ten_percent_sample_is_unbiased_and_deterministic(spark, data_dir, posts):
    estimates = collect_rows(reports.sampled_negative_share(spark, data_dir))
    assert_rows_equal(reports.sampled_negative_share(spark, data_dir), estimates)
    for topic, n_posts, n_sampled, share in estimates:
        labels = posts.polarity[posts.topic == topic]
        assert n_posts == len(labels)
        assert abs(n_sampled - n_posts / 10) <= 4 * math.sqrt(n_posts / 10) + 1
        assert abs(share - (labels == "Negative").mean()) <= 2 / math.sqrt(n_sampled)


def test_frequent_word_estimates_are_within_error_bound(spark, data_dir):
    query = "SELECT polarity, unnest(words) FROM $archived_posts WHERE polarity IN ('Positive', 'Negative')"
    occurrences = collect_rows(run_sql(sql.expand_placeholders(query), data_dir))
    counts = Counter(occurrences)
    totals = Counter(polarity for polarity, _ in occurrences)
    estimates = {
        (polarity, word): (n, total)
        for polarity, word, n, total in collect_rows(
            streams.stream_frequent_words(spark, data_dir)
        )
    }
    assert {key for key, n in counts.items() if n >= totals[key[0]] / 500} <= set(
        estimates
    )
    for key, (estimate, total) in estimates.items():
        assert total == totals[key[0]] and counts[key] >= total / 1000 >= abs(
            estimate - counts[key]
        )


def _edges(query: str, data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, endpoints = np.unique(
        collect_rows(run_sql(sql.expand_placeholders(query), data_dir)),
        return_inverse=True,
    )
    return nodes, *endpoints.reshape(-1, 2).T


def test_mention_influence_matches_converged_page_rank(spark, data_dir, posts):
    query = "FROM (SELECT author, unnest(mentions) AS other FROM $posts) WHERE author != other"
    accounts, source, target = _edges(query, data_dir)
    out_degree = np.bincount(source, minlength=len(accounts))
    rank = np.ones(len(accounts))
    for _ in range(200):
        contributions = np.bincount(
            target, rank[source] / out_degree[source], len(accounts)
        )
        rank = 0.15 + 0.85 * (
            contributions + rank[out_degree == 0].sum() / len(accounts)
        )
    actual = collect_rows(reports.mention_influence(spark, data_dir))
    n_posts = Counter(posts.author)
    assert {row[0]: row[1] for row in actual} == pytest.approx(
        dict(zip(accounts, rank)), rel=0.01
    )
    assert all(row[2] == n_posts[row[0]] for row in actual)


def test_valence_propagation_matches_ten_numpy_iterations(spark, data_dir):
    query = """FROM (
        SELECT unnest(words[:-2]) AS one, unnest(words[2:]) AS other
        FROM (SELECT string_split(lemma_text, ' ') AS words FROM $lemmatize_posts)) WHERE one != other"""
    lemmas, first, second = _edges(query, data_dir)
    source = np.concatenate([first, second])
    target = np.concatenate([second, first])
    lexicon = dict(
        collect_rows(run_sql(sql.load_statement("lexicon_valences"), data_dir))
    )
    in_lexicon = np.isin(lemmas, list(lexicon))
    valences = np.array([lexicon.get(lemma, 0.0) for lemma in lemmas])
    for _ in range(10):
        valences = np.where(
            in_lexicon,
            valences,
            np.bincount(target, valences[source]) / np.bincount(target),
        )
    actual = dict(
        collect_rows(
            words.valence_propagation(spark, data_dir).select("lemma", "valence")
        )
    )
    assert actual == pytest.approx(
        dict(zip(lemmas[~in_lexicon], valences[~in_lexicon])), abs=1e-9
    )


def test_raw_scoring_matches_human_labels_better_than_cleaned_scoring(
    spark, data_dir, posts
):
    annotated = _join_with_posts(
        posts, labelling.raw_text_sentiment(spark, data_dir)
    ).dropna(subset="verdict")
    assert (annotated.polarity == annotated.verdict).mean() > (
        annotated.polarity_known == annotated.verdict
    ).mean()


def test_trained_model_is_accurate_on_held_out_posts(spark, data_dir, tmp_path):
    predictions = learning.trained_polarity_model(spark, data_dir, str(tmp_path))
    report = spark.read.parquet(str(tmp_path / "accuracy")).first()
    assert report.accuracy >= max(0.75, report.baseline + 0.1)
    assert (
        report.n_test
        == predictions.where("verdict IS NOT NULL AND msg_offset % 5 = 0").count()
    )
    labelled = classifier.load_scorer(spark, str(tmp_path))(
        texts(spark, ["It is good", "It is not good", None])
    )
    assert_rows_equal(
        labelled.select("id", "polarity"), enumerate(["Positive", "Negative", None])
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    messages = [
        make_message(offset, ("so good", "so bad", "so so")[offset % 3])
        for offset in range(60)
    ]
    predictions = []
    for held_out in ("Positive", "Negative"):
        labels = [
            held_out if offset % 5 == 0 else ("Negative", "Positive")[offset % 3 == 0]
            for offset in range(60)
        ]
        ratings = [
            ("t", 0, offset, 1, label, at()) for offset, label in enumerate(labels)
        ]
        (tmp_path / held_out).mkdir()
        input_dir = write_data_folder(
            tmp_path / held_out, messages=messages, ratings=ratings
        )
        scored = learning.trained_polarity_model(
            spark, input_dir, str(tmp_path / "models")
        )
        predictions.append(collect_rows(scored.select("msg_offset", "p_positive")))
    assert_rows_equal(*predictions)


def test_load_scorer_uses_latest_model_after_each_run(spark, tmp_path):
    for run_id, (kind_label, cruel_label) in enumerate(
        [("Positive", "Negative"), ("Negative", "Positive")]
    ):
        (tmp_path / str(run_id)).mkdir()
        archived = [
            (1, "kind", "", at(), kind_label),
            (1, "cruel", "", at(), cruel_label),
        ] * 10
        input_dir = write_data_folder(tmp_path / str(run_id), scored_posts=archived)
        learning.stream_model_scoring(spark, input_dir, str(tmp_path / "models"))
        scorer = classifier.load_scorer(spark, str(tmp_path / "models"))
        assert (
            scorer(texts(spark, ["kind"], "cleaned_text")).first().polarity
            == kind_label
        )


def test_incremental_run_upserts_daily_sketches(spark, tmp_path):
    runs = [[(0, "ann"), (1, "bob")], [(1, "bob"), (1, "cy"), (2, "ann")]]
    for run_id, posts in enumerate(runs):
        (tmp_path / str(run_id)).mkdir()
        messages = [
            make_message(offset, "good", at(days=day), author)
            for offset, (day, author) in enumerate(posts)
        ]
        input_dir = write_data_folder(tmp_path / str(run_id), messages=messages)
        reach = reports.approx_author_reach(
            spark, input_dir, str(tmp_path / "sketches")
        )
    expected = [
        ("2024-03-04", 1, 1),
        ("2024-03-05", 2, 2),
        ("2024-03-06", 1, 1),
        ("all", 4, 3),
    ]
    assert_rows_equal(reach.select("span", "n_posts", "approx_authors"), expected)


def test_model_trained_on_archive_agrees_with_lexicon(spark, data_dir, posts):
    joined = _join_with_posts(posts, learning.stream_model_scoring(spark, data_dir))
    assert len(joined) == len(posts)
    assert (joined.polarity == joined.polarity_known).mean() >= 0.73
    assert joined.groupby("cleaned_text").p_positive.nunique().max() == 1


def _closed_form_weights(examples: list[tuple]) -> dict[str, float]:
    doc_freq = Counter(lemma for lemmas, _ in examples for lemma in set(lemmas))
    vocabulary = [lemma for lemma, n in doc_freq.items() if n >= 5]
    features = np.array(
        [[lemma in lemmas for lemma in vocabulary] for lemmas, _ in examples], float
    )
    targets = [1 if label == "Positive" else -1 for _, label in examples]
    return dict(
        zip(
            vocabulary,
            np.linalg.solve(
                features.T @ features + 10 * np.eye(len(vocabulary)),
                features.T @ targets,
            ),
        )
    )


def test_learned_weights_match_closed_form_and_load_as_lexicon(
    spark, data_dir, lists, tmp_path
):
    query = """SELECT regexp_extract_all(lemma_text, '[^ ]+'), verdict
        FROM $lemmatize_posts JOIN $verdicts USING (topic, partition_id, msg_offset) WHERE lemma_text IS NOT NULL"""
    expected = _closed_form_weights(
        collect_rows(run_sql(sql.expand_placeholders(query), data_dir))
    )
    weights_df = learning.learned_valences(spark, data_dir, str(tmp_path))
    assert dict(collect_rows(weights_df.select("lemma", "weight"))) == pytest.approx(
        expected, abs=0.003
    )
    updated_lists = lists.replacing(
        lexicon=spark.read.parquet(str(tmp_path / "lexicon.parquet"))
    )
    assert (
        label_texts(texts(spark, ["terrible"]), updated_lists).first().polarity
        == "Negative"
    )


@pytest.mark.parametrize("lot_uses", [1000, 20])
@pytest.mark.parametrize(
    "verdicts", [["Positive", "Negative", "Negative"], ["Positive"]]
)
def test_solver_converges_to_closed_form_from_any_initial_guess(
    spark, monkeypatch, lot_uses, verdicts
):
    monkeypatch.setattr(ridge, "LOT_USES", lot_uses)
    rng = random.Random(4)
    examples = [
        (["always", f"rare{n}", *rng.choices("abc", k=2)], rng.choice(verdicts))
        for n in range(40)
    ]
    weights_df = ridge.learn_weights(
        make_dataframe(spark, "lemmas array<string>, verdict string", examples)
    )
    assert dict(collect_rows(weights_df.select("lemma", "weight"))) == pytest.approx(
        _closed_form_weights(examples), abs=0.003
    )


def test_theme_clusters_align_with_topics(spark, data_dir, tmp_path):
    clustered = (
        learning.complaint_themes(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    )
    purity = clustered.groupby(["theme_id", "topic"]).size().groupby(
        "theme_id"
    ).max().sum() / len(clustered)
    assert (
        clustered.theme_id.between(0, 11).all()
        and clustered.theme_id.value_counts(normalize=True).max() <= 0.5
    )
    assert purity >= clustered.topic.value_counts(normalize=True).max() + 0.3
    assert {
        row.theme_id
        for row in spark.read.parquet(str(tmp_path / "leading_words")).collect()
    } == set(clustered.theme_id)


def test_rare_subjects_get_separate_themes_in_imbalanced_data(spark):
    rng = random.Random(8)
    sizes = [(1900, 220), (500, 300), (500, 300), (500, 300), (500, 300)]
    rows = [
        (domain, [f"{domain}-{i}" for i in rng.sample(range(n_subjects), 3)])
        for domain, (n_posts, n_subjects) in enumerate(sizes)
        for _ in range(n_posts)
    ]
    clustered = (
        themes.assign_themes(
            make_dataframe(spark, "field int, subjects array<string>", rows)
        )
        .toArrow()
        .to_pandas()
    )
    assert clustered.groupby(["theme_id", "field"]).size().groupby(
        "theme_id"
    ).max().sum() >= 0.97 * len(rows)


@pytest.mark.parametrize("n_subjects", [1, 3])
def test_assigns_one_theme_per_unrelated_subject(spark, n_subjects):
    posts = make_dataframe(
        spark,
        "subjects array<string>",
        [([f"thing{i}"],) for i in range(n_subjects)] * 2,
    )
    assert_rows_equal(
        themes.assign_themes(posts).groupBy("theme_id").count(),
        [(theme, 2) for theme in range(n_subjects)],
    )


def test_subjects_are_distinct_nouns_not_in_lexicon(spark, lists):
    actual = themes.with_subjects(
        clean_texts(texts(spark, ["boxes box xes problems geese", "bad", None]), lists),
        lists,
    )
    assert collect_rows(actual.select("subjects")) == [(["box", "goose"],)]


def test_forecast_outperforms_mean_baseline(spark, data_dir, posts):
    hourly = learning.polarity_volume_forecast(spark, data_dir).toArrow().to_pandas()
    history = posts[posts.post_day < posts.post_day.max()]
    baseline = hourly.polarity.map(
        history.polarity.value_counts() / 24 / history.post_day.nunique()
    )
    assert len(hourly) == 48 and hourly.n_actual.sum() == len(posts) - len(history)
    assert (hourly.forecast - hourly.n_actual).abs().sum() <= 0.8 * (
        baseline - hourly.n_actual
    ).abs().sum()


def test_forecast_excludes_last_day_from_training(spark):
    single_day_posts = make_dataframe(
        spark, "msg_time timestamp, polarity string", [(at(90), "Negative")] * 3
    )
    hourly = forecast.backtest_last_day(single_day_posts)
    assert collect_rows(
        hourly.selectExpr("count(*)", "sum(n_actual)", "max(forecast)")
    ) == [(48, 3, 0)]


def test_words_with_shared_contexts_are_similar_unless_valences_are_opposite(
    spark, lists, monkeypatch
):
    monkeypatch.setattr(word_vectors, "TILE_WORDS", 2)
    templates = {
        "such {} food": ["good", "goood", "tasty"],
        "awfully {} train": ["slow", "sluggish", "happy"],
    }
    corpus = [
        template.format(word)
        for template, fillers in templates.items()
        for word in fillers
    ] * 6
    vectors = word_vectors.build_word_vectors(
        count_lemma_bigrams(
            clean_texts(texts(spark, [*corpus, "", None]), lists), lists
        )
    )
    similar = word_vectors.similar_to_lexicon(vectors, lists.valences).where(
        "similarity > 0.9"
    )
    assert_rows_equal(
        similar.select("word", "place", "similar_word", "is_spelling_variant"),
        [
            ("good", 1, "goood", True),
            ("good", 2, "tasty", False),
            ("slow", 1, "sluggish", False),
            ("happy", 1, "sluggish", False),
        ],
    )


def test_finds_rare_context_synonyms_and_spelling_variants(spark, lists):
    common_bigrams = [(f"common{i}", f"usual{i}", 50) for i in range(400)]
    rare_bigrams = [
        (word, f"rare{i}", 1)
        for word in ("happy", *(f"glad{n}" for n in range(5)))
        for i in range(6)
    ]
    # Synthetic misspellings, plus a similarly spelled word that should not match.
    misspellings = [
        ("haaappy", "rare0", 1),
        ("hapy", "rare1", 2),
        ("porblem", "big", 1),
        ("probler", "usual1", 9),
    ]
    bigrams = [*common_bigrams, *rare_bigrams, *misspellings, ("problem", "big", 5)]
    bigrams_df = make_dataframe(
        spark, "first string, second string, weight bigint", bigrams
    )
    similar = word_vectors.similar_to_lexicon(
        word_vectors.build_word_vectors(bigrams_df), lists.valences
    )
    assert_rows_equal(
        similar.where("similarity > 0.9 OR is_spelling_variant").select(
            "word", "similar_word", "is_spelling_variant"
        ),
        [
            *(("happy", f"glad{n}", False) for n in range(5)),
            ("happy", "haaappy", True),
            ("happy", "hapy", True),
            ("problem", "porblem", True),
        ],
    )
