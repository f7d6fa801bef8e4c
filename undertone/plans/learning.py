"""Machine learning jobs for model training and inference."""

import logging

from pyspark.sql import DataFrame, SparkSession

from undertone.functions.posts import POSITION_COLUMNS
from undertone.models import classifier, forecast, ridge, themes, word_vectors
from undertone.models.naive_bayes import NaiveBayes
from undertone.operators.preprocess import clean_texts, decode, lemmatize
from undertone.operators.vocabulary import count_lemma_bigrams
from undertone.plans.inputs import JobInputs
from undertone.sources.sinks import BatchLog
from undertone.sources.tables import read_table
from undertone.sources.workspace import (
    materialize,
    create_scratch_folder,
    create_run_folder,
    save,
)
from undertone.streaming import scoring
from undertone.streaming.schedule import Schedule

logger = logging.getLogger(__name__)


def _load_annotated_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = JobInputs(spark, data_dir)
    return lemmatize(
        clean_texts(decode(inputs.judged_messages()), inputs.lists), inputs.lists
    )


def naive_bayes_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post with an interpretable naive Bayes model trained on the lemmas of annotated posts."""
    inputs = JobInputs(spark, data_dir)
    scorer = NaiveBayes.fit(
        _load_annotated_lemmas(spark, data_dir), "lemmas", "verdict"
    ).scorer("lemmas")
    return scorer(lemmatize(inputs.cleaned_posts(), inputs.lists)).select(
        *POSITION_COLUMNS, "log_odds", "polarity"
    )


def trained_polarity_model(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Label each post with a classifier trained on annotated raw text, which captures negation, slang and emoji.

    The model is saved for the scoring job, together with its accuracy on the held-out posts.
    """
    messages = read_table(spark, data_dir, "messages", spread=True).filter(
        "msg_value IS NOT NULL"
    )
    posts = decode(messages).select(*POSITION_COLUMNS, "raw_text")
    ratings = read_table(spark, data_dir, "ratings")
    folder = create_run_folder(spark, keep, "model")
    classifier.train(
        classifier.with_split(posts, ratings).filter("split = 'train'"),
        "raw_text",
        "verdict",
        folder,
    )
    # Score and drop the raw text before joining to the verdicts, to avoid shuffling it.
    scores = classifier.load_scorer(spark, folder)(posts).drop("raw_text")
    predictions = materialize(classifier.with_split(scores, ratings))
    metrics = save(
        classifier.held_out_accuracy(predictions), f"{folder}/accuracy"
    ).first()
    logger.info(
        "saved the model to %s; on the held-out posts: %s", folder, metrics.asDict()
    )
    return predictions.select(
        *POSITION_COLUMNS, "split", "verdict", "p_positive", "polarity"
    )


def stream_model_scoring(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Train and save a model on the labelled archive, then load it to score the message stream."""
    folder = create_run_folder(spark, keep, "model")
    classifier.train(
        read_table(spark, data_dir, "scored_posts", spread=True),
        "cleaned_text",
        "polarity",
        folder,
    )
    inputs = JobInputs(spark, data_dir, streaming=True)
    predictions = BatchLog(
        spark, create_scratch_folder(spark, "predictions"), scoring.PREDICTIONS_SCHEMA
    )
    schedule = Schedule.one_off(spark)
    scoring.start_model_scoring(
        inputs.messages(), inputs.lists, folder, predictions, schedule
    ).awaitTermination()
    return predictions.read().drop("batch_id")


def learned_valences(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Return word weights learned from human annotations, and save them as a lexicon for the scorer."""
    weights = ridge.learn_weights(_load_annotated_lemmas(spark, data_dir))
    ridge.weights_to_lexicon(weights).write.parquet(
        f"{create_run_folder(spark, keep, 'learned')}/lexicon.parquet"
    )
    return weights


def complaint_themes(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Assign a theme to each negative post with at least one subject, and save each theme's top subjects."""
    inputs = JobInputs(spark, data_dir)
    complaints = themes.with_subjects(
        inputs.labelled_posts().filter("polarity = 'Negative'"), inputs.lists
    )
    assignments = themes.assign_themes(
        materialize(complaints.select(*POSITION_COLUMNS, "subjects"))
    )
    themes.leading_words(assignments).write.parquet(
        f"{create_run_folder(spark, keep, 'themes')}/leading_words"
    )
    return assignments.selectExpr(
        *POSITION_COLUMNS, "size(subjects) AS n_subjects", "theme_id"
    )


def polarity_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last day's hourly positive and negative post counts with a forecast from earlier days."""
    return forecast.backtest_last_day(JobInputs(spark, data_dir).labelled_posts())


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each lexicon word in the corpus: likely synonyms and spelling variants."""
    inputs = JobInputs(spark, data_dir)
    vectors = word_vectors.build_word_vectors(
        count_lemma_bigrams(inputs.cleaned_posts(), inputs.lists)
    )
    return word_vectors.similar_to_lexicon(vectors, inputs.lists.valences)
