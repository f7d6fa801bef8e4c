"""Tests that operators which split hot keys match a single-window or brute-force reference implementation."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.building import make_dataframe, texts
from tests.comparing import assert_rows_equal, collect_rows
from undertone.functions.sql import named
from undertone.operators import graphs, hashtag_pairs, sequences, vocabulary
from undertone.operators.preprocess import clean_texts
from undertone.session import defaults

EDGE_SCHEMA = "source int, target int, weight int"


@pytest.mark.parametrize("block", [None, "id DIV 7"])
def test_running_aggregates_match_single_window(spark, many_partitions, block):
    df = spark.range(600).selectExpr(
        "id",
        "if(id % 4 = 0, id % 5, 9) AS key",
        "nullif(pmod(hash(id), 50), 3) AS value",
    )
    aggregates = {
        f"the_{function}": (function, "value") for function in ("sum", "min", "max")
    }
    window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = df.selectExpr(
        "*",
        f"coalesce(sum(value) {window}, 0)",
        f"min(value) {window}",
        f"max(value) {window}",
    )
    assert_rows_equal(
        sequences.with_running_aggregates(df, ["key"], ["id"], aggregates, block),
        collect_rows(expected),
    )


def test_hot_key_is_split_into_bounded_ordered_blocks(spark):
    df = spark.range(200_000).selectExpr("xxhash64(id) AS value", "'hot' AS key")
    blocks = sequences.with_balanced_blocks(df, ["key"], ["value"]).groupBy("block")
    block_stats = sorted(
        collect_rows(
            blocks.agg(*named(n="count(*)", low="min(value)", high="max(value)"))
        )
    )
    assert max(n for _, n, _, _ in block_stats) <= 16_384
    assert all(previous[3] < current[2] for previous, current in pairwise(block_stats))


def test_page_rank_handles_sharded_hub_dangling_nodes_and_cycle(spark, monkeypatch):
    monkeypatch.setattr(graphs, "SHARD_EDGES", 5)
    rng, n = random.Random(3), 60
    weights = {(0, node): 1 for node in range(1, n)} | {(58, 59): 1, (59, 58): 2}
    weights |= {
        (node, rng.choice([0, rng.randrange(n)])): rng.randrange(1, 9)
        for node in [*range(1, 40)] * 3
    }
    adjacency = np.zeros((n, n))
    for (source, target), weight in weights.items():
        adjacency[target, source] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15)
    )
    ranks = dict(
        collect_rows(
            graphs.page_rank(
                make_dataframe(
                    spark,
                    EDGE_SCHEMA,
                    [(*edge, weight) for edge, weight in weights.items()],
                )
            )
        )
    )
    assert [ranks[node] for node in range(n)] == pytest.approx(expected, rel=0.01)


@pytest.mark.parametrize("batch_rows", [16, 10_000])
def test_connected_components_of_long_chain_star_and_pair(
    spark, monkeypatch, batch_rows
):
    monkeypatch.setattr(graphs, "LOT_EDGES", batch_rows)
    edges = [
        *zip(range(500), range(1, 501)),
        *((1000, 1001 + leaf) for leaf in range(300)),
        (2000, 2001),
    ]
    random.Random(6).shuffle(edges)
    with defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        components = graphs.connected_components(
            make_dataframe(spark, "a int, b int", edges)
        ).groupBy("component")
    assert sorted(n for _, n in collect_rows(components.count())) == [2, 301, 501]


def test_find_tree_roots_handles_deep_tree(spark):
    forest = [(0, None), *((node, node - 1) for node in range(1, 70)), (100, None)]
    actual = graphs.find_tree_roots(
        make_dataframe(spark, "node int, parent int", forest)
    )
    assert_rows_equal(actual, [*((node, 0, node) for node in range(70)), (100, 100, 0)])


def _tagged_posts(spark, post_tags: list[list[str]]):
    posts = texts(spark, [" ".join(f"#{tag}" for tag in tags) for tags in post_tags])
    return posts.selectExpr("*", "if(id % 2 = 1, 'Negative', 'Positive') AS polarity")


@pytest.mark.parametrize("tile", [3, 64])
def test_pair_counts_are_exact_for_posts_with_many_hashtags(spark, monkeypatch, tile):
    monkeypatch.setattr(hashtag_pairs, "TILE_TAGS", tile)
    rng = random.Random(8)
    tag_sets = [
        range(150),
        range(60, 260),
        range(0, 300, 2),
        *[range(230, 300)] * 2,
        [0, 1],
        [299, 298],
    ]
    tag_sets += [rng.sample(range(320), rng.randrange(1, 9)) for _ in range(100)]
    post_tags = [sorted(f"t{tag}" for tag in tags) for tags in tag_sets]
    tag_counts = Counter(tag for tags in post_tags for tag in tags)
    pair_counts, negative_counts = (
        Counter(pair for tags in subset for pair in combinations(tags, 2))
        for subset in (post_tags, post_tags[1::2])
    )
    expected = [
        (
            a,
            b,
            n,
            negative_counts[a, b],
            n * len(post_tags) / (tag_counts[a] * tag_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    assert_rows_equal(
        hashtag_pairs.aggregate_hashtag_pairs(_tagged_posts(spark, post_tags)), expected
    )


def test_post_with_every_hashtag_does_not_cause_pair_explosion(spark):
    tag_pairs = [[f"a{i}", f"b{i}"] for i in range(25_000)]
    actual = hashtag_pairs.aggregate_hashtag_pairs(
        _tagged_posts(spark, [*tag_pairs, [tag for tags in tag_pairs for tag in tags]])
    )
    assert_rows_equal(
        actual.select("first_tag", "second_tag", "n_posts"),
        [(*tags, 2) for tags in tag_pairs],
    )


def test_valence_propagation_runs_exactly_ten_iterations(spark, lists):
    chain = ["good", *(f"ww{letter}" for letter in "abcdefghijkl")]
    posts = [" ".join(chain), "wwa wwa problems", "wwa problem", "alone", None]
    weights = Counter(
        {pair: 1 for pair in zip(chain, chain[1:])} | {("wwa", "problem"): 2}
    )
    weights += Counter({pair[::-1]: weight for pair, weight in weights.items()})
    adjacency = {
        word: {b: weight for (a, b), weight in weights.items() if a == word}
        for word in chain[1:]
    }
    valences = dict.fromkeys(chain, 0.0) | {"good": 2.0, "problem": -1.5}
    for _ in range(10):
        valences |= {
            w: sum(valences[b] * n for b, n in edges.items()) / sum(edges.values())
            for w, edges in adjacency.items()
        }
    assert valences["wwj"] != 0 == valences["wwk"]
    actual = vocabulary.propagate_valences(
        clean_texts(texts(spark, posts), lists), lists
    )
    assert_rows_equal(
        actual,
        [(word, len(edges), valences[word]) for word, edges in adjacency.items()],
    )
