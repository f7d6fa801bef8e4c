"""Multinomial naive Bayes. The model is a table with one weight per feature, trained in a single pass."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from undertone.functions import valence
from undertone.functions.sql import with_column_computed_once, let, named
from undertone.operators.word_table import WordTable
from undertone.sources.workspace import materialize

# Number of most frequent features to broadcast when the full model is too large to broadcast.
COMMON_FEATURES = 250_000


@dataclass(frozen=True)
class NaiveBayes:
    """A model whose ``weights`` hold each ``feature``, its contribution to the Positive log odds, and its count ``n``.

    Counts come from the training data. The row with a null feature stores the prior.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, features: str, label: str) -> "NaiveBayes":
        """Fit with Laplace smoothing, given SQL for the string array of features and the Positive/Negative label."""
        counts = materialize(
            examples.selectExpr(
                f"{label} = 'Positive' AS is_positive",
                f"explode(array_append({features}, NULL))",
            )
            .groupBy(*named(feature="col"))
            .agg(
                *named(
                    positive="count_if(is_positive)",
                    negative="count_if(NOT is_positive)",
                )
            )
        )
        imbalance = counts.filter("feature IS NOT NULL").selectExpr(
            "ln(sum(positive + 1)) - ln(sum(negative + 1))"
        )
        weight_expr = (
            "ln(positive + 1) - ln(negative + 1) - if(feature IS NULL, 0, imbalance)"
        )
        columns = "feature", f"{weight_expr} AS weight", "positive + negative AS n"
        return cls(
            counts.withColumn("imbalance", imbalance.scalar()).selectExpr(*columns)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NaiveBayes":
        """Load a saved model from ``folder``."""
        return cls(
            spark.read.schema("feature string, weight double, n bigint").parquet(folder)
        )

    def save(self, folder: str) -> None:
        """Write the model to a new directory."""
        self.weights.write.parquet(folder)

    def scorer(self, features: str) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that adds ``log_odds``, ``p_positive`` and ``polarity``, ignoring unseen features."""
        prior = (
            self.weights.filter("feature IS NULL")
            .selectExpr("coalesce(sum(weight), 0D)")
            .first()[0]
        )
        entries = self.weights.filter("feature IS NOT NULL").selectExpr(
            "feature AS word", "weight AS entry", "n"
        )
        table = WordTable(entries.drop("n"))
        common = (
            None
            if table.is_shipped
            else WordTable(entries.orderBy(desc("n"), "word").limit(COMMON_FEATURES))
        )

        def score(df: DataFrame) -> DataFrame:
            if common and common.is_shipped:
                weighted = _with_feature_weights(df, features, common, table)
            else:
                weighted = table.look_up(df, features, "_weights")
            return with_column_computed_once(
                weighted, "log_odds", f"{valence.total('_weights')} + {prior}D"
            ).selectExpr(
                "* EXCEPT (_weights)",
                "1 / (1 + exp(-log_odds)) AS p_positive",
                f"{valence.polarity('log_odds')} AS polarity",
            )

        return score


def _with_feature_weights(
    df: DataFrame, features: str, common: WordTable, full_table: WordTable
) -> DataFrame:
    """Add ``_weights``: the sum of the common weights, then each rare weight. Only rare features require a join."""
    with_common = common.look_up(
        with_column_computed_once(df, "_features", features), "_features", "_found"
    )
    parts = f"({valence.total('found')} AS total, filter(_features, (feature, i) -> found[i] IS NULL) AS rare)"
    split = with_column_computed_once(
        with_common, "_parts", let("found", "_found", parts)
    ).drop("_features", "_found")
    return full_table.look_up(split, "_parts.rare", "_rare").selectExpr(
        "* EXCEPT (_parts, _rare)", "array_prepend(_rare, _parts.total) AS _weights"
    )
