"""Batch reports on words and phrases."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import vocabulary
from undertone.plans.inputs import JobInputs
from undertone.sources.tables import read_table


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 words that contribute most to sentiment per topic and day."""
    inputs = JobInputs(spark, data_dir)
    return vocabulary.get_strongest_lemmas(inputs.cleaned_posts(), inputs.lists)


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by aspect, attributing each lexicon word to the nearest noun."""
    inputs = JobInputs(spark, data_dir)
    return vocabulary.aggregate_aspect_sentiment(inputs.cleaned_posts(), inputs.lists)


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that distinguish negative from positive posts in the archive."""
    return vocabulary.find_distinctive_words(
        read_table(spark, data_dir, "scored_posts")
    )


def polarity_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 bigrams and top 100 trigrams by frequency for each label."""
    return vocabulary.get_top_phrases(
        read_table(spark, data_dir, "scored_posts", spread=True)
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 words with the highest day-over-day growth, along with the negativity of their posts."""
    return vocabulary.trending_words(read_table(spark, data_dir, "scored_posts"))


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words missing from the lexicon, such as slang, with the sentiment of the posts they appear in."""
    inputs = JobInputs(spark, data_dir)
    return vocabulary.find_lexicon_candidates(inputs.labelled_posts(), inputs.lists)


def valence_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer valences for out-of-lexicon words by propagating from adjacent words for ten iterations."""
    inputs = JobInputs(spark, data_dir)
    return vocabulary.propagate_valences(inputs.cleaned_posts(), inputs.lists)


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each misspelling in the comments with its frequency, most likely correction and error type."""
    return JobInputs(spark, data_dir).misspellings()
