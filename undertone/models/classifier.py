"""Persistable text classifiers that can replace the lexicon scorer in the scoring job."""

from pyspark.sql import DataFrame, SparkSession

from undertone.functions import valence
from undertone.functions.posts import POSITION_COLUMNS
from undertone.functions.sql import is_in, let, named
from undertone.models.naive_bayes import NaiveBayes
from undertone.operators.scorer_audits import compute_majority_verdicts
from undertone.operators.scorers import Scorer
from undertone.sources import files
from undertone.sources.workspace import RUN_FOLDER_GLOB

# English negation words. Contractions ending in "n't" are matched separately.
NEGATING_WORDS = (
    "cannot cant didnt dont hardly isnt neither never no none nope nor not nothing nowhere rarely seldom wasnt "
    "without wont"
).split()
# Tokens that end a negation's scope.
CLAUSE_DELIMITERS = (".", ",", "!", "?", ";", "but")
NEGATION_WINDOW = 3

# Matches a word with an optional contraction, an emoticon, or any other non-whitespace character, such as an emoji.
_RAW_TOKEN = r"[\p{L}\p{N}]+(?:\x27\p{L}+)?|[:;]-?[()dp/]|<3|\S"


def _mark_negation(tokens_expr: str) -> str:
    """Build SQL for the distinct tokens, prefixing negated ones with ``!`` so "not good" gets its own feature."""
    negation_flag = f"""CASE
        WHEN {is_in("token", NEGATING_WORDS)} OR endswith(token, "n't") THEN true
        WHEN {is_in("token", CLAUSE_DELIMITERS)} THEN false
    END"""
    is_negated = f"coalesce({', '.join(f'get(roles, i - {lag + 1})' for lag in range(NEGATION_WINDOW))})"
    marked_tokens = f"array_distinct(transform(tokens, (token, i) -> if({is_negated}, '!' || token, token)))"
    return let(
        "tokens",
        tokens_expr,
        let("roles", f"transform(tokens, token -> {negation_flag})", marked_tokens),
    )


_RAW_TEXT = (
    r"""regexp_replace(lower(replace(raw_text, '’', "'")), r'https?://\S+|@\w+', ' ')"""
)

# Feature extraction expression for each supported text column.
FEATURES = {
    "raw_text": _mark_negation(f"regexp_extract_all({_RAW_TEXT}, r'{_RAW_TOKEN}', 0)"),
    "cleaned_text": _mark_negation("array_remove(split(cleaned_text, ' '), '')"),
}


def train(examples: DataFrame, text_col: str, label_col: str, model_dir: str) -> None:
    """Train and save a model that predicts ``label_col`` from ``text_col`` (``raw_text`` or ``cleaned_text``).

    Rows with null text or a label other than Positive or Negative are excluded.
    """
    valid_examples = examples.filter(
        f"{text_col} IS NOT NULL AND {label_col} IN ('Positive', 'Negative')"
    )
    NaiveBayes.fit(valid_examples, FEATURES[text_col], label_col).save(
        f"{model_dir}/{text_col}"
    )


def load_scorer(spark: SparkSession, model_dir: str) -> Scorer:
    """Load the latest model in ``model_dir`` as a scorer that adds ``p_positive`` and ``polarity``."""
    run_dirs = [
        f"{model_dir}/{run}"
        for run in files.list_matching(spark, model_dir, RUN_FOLDER_GLOB)
    ]
    model_dir = max(
        (run for run in run_dirs if files.list_matching(spark, run, "*/_SUCCESS")),
        default=model_dir,
    )
    text_cols = [
        name for name in files.list_matching(spark, model_dir) if name in FEATURES
    ]
    if len(text_cols) != 1:
        raise ValueError(
            f"expected one saved classifier in {model_dir}, but found {len(text_cols)}"
        )
    score = NaiveBayes.load(spark, f"{model_dir}/{text_cols[0]}").scorer(
        FEATURES[text_cols[0]]
    )
    polarity_expr = f"{valence.polarity('p_positive', 0.5)} AS polarity"
    return lambda posts: score(posts).selectExpr(
        "* EXCEPT (log_odds, polarity)", polarity_expr
    )


def with_split(posts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the raters' majority ``verdict`` and a ``split``: ``unrated``, ``test`` (every fifth offset) or ``train``."""
    split_expr = "CASE WHEN verdict IS NULL THEN 'unrated' WHEN msg_offset % 5 = 0 THEN 'test' ELSE 'train' END"
    # Verdicts scale with the posts but have far fewer rows and columns. A shuffle hash join avoids sorting the posts.
    joined = posts.join(
        compute_majority_verdicts(ratings).hint("shuffle_hash"),
        list(POSITION_COLUMNS),
        "left",
    )
    return joined.selectExpr("*", f"{split_expr} AS split")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test split's size, accuracy and majority-class baseline."""
    majority_count = (
        "greatest(count_if(verdict = 'Positive'), count_if(verdict = 'Negative'))"
    )
    return predictions.filter("split = 'test'").agg(
        *named(
            n_test="count(*)",
            accuracy="try_divide(count_if(polarity = verdict), count(*))",
            baseline=f"try_divide({majority_count}, count(*))",
        )
    )
