"""Scorer evaluation: lexicon coverage, rule ablation and accuracy against human ratings."""

from pyspark.sql import DataFrame

from undertone.functions import valence
from undertone.functions.posts import COMPOUND_UNITS, POSITION_COLUMNS
from undertone.functions.sql import with_column_computed_once, named
from undertone.functions.text import extract_words
from undertone.functions.times import utc_date
from undertone.functions.valence import ContextRules
from undertone.operators.preprocess import TOKENS_EXPR
from undertone.operators.scoring import label, with_terms
from undertone.operators.sequences import with_running_aggregates
from undertone.operators.word_lists import WordLists
from undertone.sources.workspace import materialize


def compute_lexicon_coverage(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Report how many cleaned posts per topic and day default to Positive because they have no net sentiment."""
    valences_df = with_column_computed_once(
        with_terms(posts, lists), "valences", valence.valences("terms")
    )
    category_expr = f"""CASE
        WHEN size(words) = 0 THEN 'empty'
        WHEN forall(valences, value -> value IS NULL) THEN 'unrated'
        ELSE array('below', 'balanced', 'above')[int(signum({valence.normalize_valence(valence.total("valences"))})) + 1]
    END"""
    count_aggs = {
        f"n_{name}": f"count_if(kind = '{name}')"
        for name in ("empty", "unrated", "balanced", "above", "below")
    }
    return (
        with_column_computed_once(valences_df, "kind", category_expr)
        .groupBy("topic", *named(post_day=utc_date("msg_time")))
        .agg(*named(n_posts="count(*)", **count_aggs))
        .selectExpr(
            "*",
            "try_divide(n_empty + n_unrated + n_balanced, n_posts - n_below) AS default_share",
        )
    )


def find_negation_label_flips(
    texts: DataFrame, lists: WordLists, text_col: str = "raw_text"
) -> DataFrame:
    """Return the texts whose label would flip if negators were not removed as stop words.

    Only texts that have a negator removed are scored.
    """
    negators = lists.table("negators")
    stop_words = lists.table("stop_words").selectExpr("lower(word) AS word")
    keep_negators_lists = lists.replacing(
        stop_words=stop_words.join(negators, "word", "left_anti")
    )
    with_negators_df = keep_negators_lists.drop_stop_words(
        texts.withColumn("_plain", extract_words(text_col)), "_plain"
    )
    words_df = with_column_computed_once(
        with_negators_df, "_kept", "_plain"
    ).selectExpr("* EXCEPT (_plain)", "_kept AS words")
    affected_df = lists.drop_stop_words(words_df, "words").filter(
        "size(words) < size(_kept)"
    )
    baseline_df = label(affected_df, lists).selectExpr(
        "* EXCEPT (words, _kept, compound, polarity)",
        "_kept AS words",
        "(compound, polarity) AS _usual",
    )
    return (
        label(baseline_df, lists)
        .filter("polarity != _usual.polarity")
        .selectExpr(
            *texts.columns,
            "_usual.*",
            "compound AS kept_compound",
            "polarity AS kept_polarity",
        )
    )


def compute_rule_ablation(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Count the scores and labels that change when each rule is disabled, in a single pass over cleaned posts."""
    variants = {
        "no_lemmas": valence.compound("verbatim_terms"),
        "no_boosters": valence.compound("terms", ContextRules(boosters=False)),
        "no_negators": valence.compound("terms", ContextRules(negators=False)),
        "no_idioms": valence.compound("terms", ContextRules(idioms=False)),
    }
    # Score each variant only for the posts that its rule applies to.
    rule_conditions = {
        "no_lemmas": "terms.lemma != verbatim_terms.lemma",
        "no_boosters": "array_max(terms.boost) IS NOT NULL",
        "no_negators": "array_max(terms.negates)",
        "no_idioms": "exists(terms, term -> term.idioms IS NOT NULL)",
    }
    fields = [
        f"if({rule_conditions[name]}, {score_expr}, NULL) AS {name}"
        for name, score_expr in variants.items()
    ]
    terms_df = lists.verbatim_terms.look_up(
        with_terms(posts, lists), TOKENS_EXPR, "verbatim_terms"
    )
    scores = with_column_computed_once(
        terms_df,
        "score",
        f"struct({valence.compound('terms')} AS usual, {', '.join(fields)})",
    )
    change_count_exprs = [
        f"""struct('{name}', count_if(score.{name} != score.usual),
            count_if(score.usual >= 0 AND score.{name} < 0), count_if(score.usual < 0 AND score.{name} >= 0))"""
        for name in variants
    ]
    return (
        scores.selectExpr(
            "count(*) AS n_posts", f"array({', '.join(change_count_exprs)}) AS effects"
        )
        .selectExpr(
            "n_posts",
            "inline_outer(effects) AS (variant, n_score_changed, n_to_negative, n_to_positive)",
        )
        .select(
            "variant", "n_posts", "n_score_changed", "n_to_negative", "n_to_positive"
        )
    )


def compute_majority_verdicts(ratings: DataFrame) -> DataFrame:
    """Return the majority-vote label of each rated message as ``verdict``. Ties are dropped."""
    return (
        ratings.filter("rating IN ('Positive', 'Negative')")
        .groupBy(*POSITION_COLUMNS)
        .agg(*named(lead="sum(if(rating = 'Positive', 1, -1))"))
        .filter("lead != 0")
        .selectExpr(*POSITION_COLUMNS, f"{valence.polarity('lead')} AS verdict")
    )


def compute_rater_agreement(ratings: DataFrame) -> DataFrame:
    """Compute how often each rater agrees with the majority of the other raters of the same message.

    A rater has one vote per message, for the label they gave it more often. ``n_compared`` counts the messages
    where neither the rater's own ratings nor the other raters' votes are tied.
    """
    votes = materialize(
        ratings.filter("rating IN ('Positive', 'Negative')")
        .groupBy(*POSITION_COLUMNS, "rater_id")
        .agg(*named(vote="int(signum(sum(if(rating = 'Positive', 1, -1))))"))
        .filter("vote != 0")
    )
    return (
        votes.join(
            materialize(votes.groupBy(*POSITION_COLUMNS).agg(*named(lead="sum(vote)"))),
            list(POSITION_COLUMNS),
        )
        .groupBy("rater_id")
        .agg(
            *named(
                n_messages="count(*)",
                negative_share="count_if(vote < 0) / count(*)",
                n_compared="count_if(lead != vote)",
                agreement="try_divide(count_if((lead - vote) * vote > 0), count_if(lead != vote))",
            )
        )
    )


def judged_messages(messages: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return messages with a non-null value and a ``verdict``. Joining first avoids scoring the other messages."""
    return messages.filter("msg_value IS NOT NULL").join(
        compute_majority_verdicts(ratings), list(POSITION_COLUMNS)
    )


def compute_accuracy_by_topic(judged_posts: DataFrame) -> DataFrame:
    """Compute each topic's confusion matrix of ``polarity`` against ``verdict``, with accuracy, precision and recall."""
    confusion_aggs = {
        "true_positive": "count_if(polarity = 'Positive' AND verdict = 'Positive')",
        "true_negative": "count_if(polarity = 'Negative' AND verdict = 'Negative')",
        "false_positive": "count_if(polarity = 'Positive' AND verdict = 'Negative')",
        "false_negative": "count_if(polarity = 'Negative' AND verdict = 'Positive')",
    }
    confusion_matrix = judged_posts.groupBy("topic").agg(*named(**confusion_aggs))
    return confusion_matrix.selectExpr(
        "*",
        f"try_divide(true_positive + true_negative, {' + '.join(confusion_aggs)}) AS accuracy",
        "try_divide(true_negative, true_negative + false_negative) AS negative_precision",
        "try_divide(true_negative, true_negative + false_positive) AS negative_recall",
    )


def sweep_thresholds(judged_posts: DataFrame) -> DataFrame:
    """Compute a confusion matrix using each observed compound score as the inclusive threshold for Positive."""
    histogram = materialize(
        judged_posts.groupBy(*named(units=COMPOUND_UNITS)).agg(
            *named(
                positive="count_if(verdict = 'Positive')",
                negative="count_if(verdict = 'Negative')",
            )
        )
    )
    totals = histogram.selectExpr(
        "struct(sum(positive) AS positive, sum(negative) AS negative)"
    )
    below_threshold_aggs = {
        "false_negative": ("sum", "positive"),
        "true_negative": ("sum", "negative"),
    }
    return (
        with_running_aggregates(
            histogram, [], ["units"], below_threshold_aggs, block="floor(units / 1000)"
        )
        .withColumn("total", totals.scalar())
        .selectExpr(
            "cast(units * 0.0001 AS decimal(5, 4)) AS threshold",
            "total.positive - false_negative AS true_positive",
            "true_negative",
            "total.negative - true_negative AS false_positive",
            "false_negative",
            "(total.positive - false_negative + true_negative) / (total.positive + total.negative) AS accuracy",
        )
    )
