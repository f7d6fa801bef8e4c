"""Batch data quality jobs for the message feed and the sentiment scorer."""

from pyspark.sql import DataFrame, SparkSession

from undertone.functions.posts import POSITION_COLUMNS
from undertone.operators import delivery, scorer_audits
from undertone.operators.preprocess import decode
from undertone.operators.raw_scoring import score_raw
from undertone.operators.scoring import label_messages
from undertone.plans.inputs import JobInputs
from undertone.sources.tables import read_table
from undertone.sources.workspace import create_scratch_folder


def message_quarantine(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be scored meaningfully and return them with the rejection reason."""
    inputs = JobInputs(spark, data_dir)
    rejected_df = delivery.quarantine_messages(
        inputs.messages(),
        inputs.lists,
        f"{keep or create_scratch_folder(spark, 'intake')}/messages",
    )
    return rejected_df.selectExpr(
        *POSITION_COLUMNS, "reason", "bigint(octet_length(msg_value)) AS n_bytes"
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each topic partition, which may indicate data loss."""
    return delivery.find_offset_gaps(read_table(spark, data_dir, "messages"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each lateness threshold would drop, to help choose a watermark delay."""
    return delivery.profile_lateness(read_table(spark, data_dir, "messages"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts that default to Positive because they have no words, no lexicon matches or a net score of zero."""
    inputs = JobInputs(spark, data_dir)
    return scorer_audits.compute_lexicon_coverage(inputs.cleaned_posts(), inputs.lists)


def negation_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose label flips because stop word removal drops a negation such as "not"."""
    inputs = JobInputs(spark, data_dir)
    flipped_df = scorer_audits.find_negation_label_flips(
        decode(inputs.messages()), inputs.lists
    )
    return flipped_df.select(
        *POSITION_COLUMNS, "compound", "kept_compound", "polarity", "kept_polarity"
    )


def scoring_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scores and labels affected by each rule: lemmatization, boosters, negators and idioms."""
    inputs = JobInputs(spark, data_dir)
    return scorer_audits.compute_rule_ablation(inputs.cleaned_posts(), inputs.lists)


def _load_annotated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = JobInputs(spark, data_dir)
    return label_messages(inputs.judged_messages(), inputs.lists)


def scorer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorer's accuracy against human annotations, per topic."""
    return scorer_audits.compute_accuracy_by_topic(
        _load_annotated_posts(spark, data_dir)
    )


def raw_scorer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw-text scorer's accuracy per topic, to measure the accuracy lost to text cleaning."""
    inputs = JobInputs(spark, data_dir)
    return scorer_audits.compute_accuracy_by_topic(
        score_raw(decode(inputs.judged_messages()), inputs.lists)
    )


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-rater agreement for each rater, which bounds the accuracy to expect from any scorer."""
    return scorer_audits.compute_rater_agreement(read_table(spark, data_dir, "ratings"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy at every classification threshold, to check whether zero is optimal."""
    return scorer_audits.sweep_thresholds(_load_annotated_posts(spark, data_dir))
