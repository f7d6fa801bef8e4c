"""Skew-prone joins are planned so that adaptive query execution can split the skewed partitions."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from undertone.models import ridge
from undertone.operators import conversations, graphs
from undertone.operators.word_table import WordTable
from undertone.session import defaults
from undertone.sources.workspace import materialize
from undertone.streaming import authors

# These settings make Spark plan a few thousand rows like a terabyte-scale table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.maxRecordsPerFile": 500,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def _posts(spark, author_expr: str, text_expr: str) -> DataFrame:
    return spark.range(4000).selectExpr(
        "'t' AS topic",
        "0L AS partition_id",
        "id AS msg_offset",
        "timestamp_seconds(id) AS msg_time",
        "if(id % 10 = 0, 'Positive', 'Negative') AS polarity",
        f"{author_expr} AS author",
        f"{text_expr} AS raw_text",
    )


def one_busy_author(spark) -> DataFrame:
    posts = _posts(spark, "if(id < 3000, 'hot', string(id))", "''")
    return authors._filter_since_last_positive(
        posts.selectExpr("*", "polarity = 'Negative' AS is_negative", "0 AS cell")
    )


def one_viral_post(spark) -> DataFrame:
    text_expr = "CASE WHEN id = 0 THEN 'news' WHEN id < 3000 THEN 'RT @0: news' ELSE 'RT @1: ' || id END"
    return conversations.summarize_repost_cascades(
        _posts(spark, "string(id)", text_expr)
    )


def one_large_circle(spark) -> DataFrame:
    return conversations.find_mutual_mention_groups(
        _posts(spark, "string(id)", "'@' || (id + 1) || ' @' || (id - 1)")
    )


def one_hub(spark) -> DataFrame:
    return graphs.connected_components(
        spark.range(1, 4000).selectExpr("if(id < 3000, 0, -id) AS a", "id AS b")
    )


def one_wide_tree(spark) -> DataFrame:
    forest = spark.range(4000).selectExpr(
        "id AS node", "if(id BETWEEN 1 AND 3000, 0L, NULL) AS parent"
    )
    return graphs.find_tree_roots(forest)


def one_common_word(spark) -> DataFrame:
    table = WordTable(
        spark.range(9).selectExpr("string(id) AS word", "id AS entry"), max_words=0
    )
    return table.look_up(
        spark.range(4000), "array('1', '1', '1', string(id))", "entries"
    )


def one_common_lemma(spark) -> DataFrame:
    lemmas_expr = "array('always', if(id % 9 = 0, string(id % 50), 'always')) AS lemmas"
    return ridge.learn_weights(
        spark.range(4000).selectExpr(lemmas_expr, "'Positive' AS verdict")
    )


@pytest.mark.parametrize(
    "job",
    [
        one_busy_author,
        one_viral_post,
        one_large_circle,
        one_hub,
        one_wide_tree,
        one_common_word,
        one_common_lemma,
    ],
)
def test_aqe_splits_skewed_partition(spark, monkeypatch, job):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        writer._df.toArrow()
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(graphs, "LOT_EDGES", 1000)
    with defaults(spark, LARGE_TABLE_CONF):
        materialize(job(spark))
    assert any("skew=true" in plan for plan in plans)
