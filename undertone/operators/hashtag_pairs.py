"""Exact hashtag co-occurrence counts, computed without enumerating every pair in every post.

Posts with identical hashtags are grouped into one weighted set, and hashtags that co-occur with others in fewer than
two posts are pruned. Wide sets, such as spam listing every popular hashtag, can still cause a quadratic blowup.

A hashtag's ``home`` is the largest wide set containing it. A set that occurs only once skips the hashtags whose home
it is. Any qualifying pair also occurs in a smaller set and is enumerated there. Its count can miss at most one set, the
smaller of its two homes, which is checked with a join. The remaining pairs of a wide set are counted in tiles.
"""

from pyspark.sql import DataFrame

from undertone.functions.posts import COUNT_AGGS, hashtags
from undertone.functions.sql import with_column_computed_once, named
from undertone.operators.word_table import WordTable
from undertone.sources.workspace import materialize

# Sets with more hashtags than this are treated as wide. Also used as the tile side length.
TILE_TAGS = 64


def aggregate_hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Return post counts and lift for hashtag pairs that co-occur in at least two labelled posts."""
    wide_set_expr = f"if(size(tags) > {TILE_TAGS}, (size(tags) AS width, sha2(array_join(tags, ' '), 256) AS id), NULL)"
    tag_sets = materialize(
        with_column_computed_once(
            posts.filter("contains(raw_text, '#')"),
            "tags",
            f"sort_array({hashtags('raw_text')})",
        )
        .filter("size(tags) > 0")
        .groupBy("tags")
        .agg(*named(**COUNT_AGGS, wide_set=wide_set_expr))
    )
    return (
        _add_wide_set_counts(_count_enumerated_pairs(tag_sets), tag_sets)
        .filter("n_posts > 1")
        .withColumn("n_tagged", tag_sets.selectExpr("double(sum(n_posts))").scalar())
        .selectExpr(
            "first_tag",
            "second_tag",
            *COUNT_AGGS,
            "n_posts * n_tagged / uses_product AS lift",
        )
    )


def _count_enumerated_pairs(tag_sets: DataFrame) -> DataFrame:
    """Count posts per pair, omitting at most one: the ``wide_set`` post, if it also contains the ``guest`` tag."""
    tag_stats = materialize(
        tag_sets.selectExpr(
            "explode(tags) AS word", "size(tags) AS width", "n_posts", "wide_set"
        )
        .groupBy("word")
        .agg(
            *named(
                uses="sum(n_posts)",
                home="max(wide_set)",
                in_company="sum(n_posts) FILTER (WHERE width > 1)",
            )
        )
        .filter("in_company > 1")
        .selectExpr("word", "(word, uses, home) AS entry")
    )
    enriched = WordTable(tag_stats).look_up(
        tag_sets.filter("size(tags) > 1"), "tags", "facts"
    )
    members_expr = "filter(array_compact(facts), tag -> n_posts > 1 OR (tag.home = wide_set) IS NOT TRUE)"
    pair_columns = named(
        uses_product="double(first_uses) * second_uses",
        wide_set="if(first_home IS NULL OR second_home IS NULL, NULL, least(first_home, second_home))",
        guest="if(first_home < second_home, second_tag, first_tag)",
    )
    return (
        _build_pair_blocks(
            with_column_computed_once(enriched, "members", members_expr).select(
                "members", *COUNT_AGGS
            )
        )
        .selectExpr(
            *COUNT_AGGS,
            "seconds",
            "inline(firsts) AS (first_tag, first_uses, first_home)",
        )
        .selectExpr(
            "* EXCEPT (seconds)",
            "inline(seconds) AS (second_tag, second_uses, second_home)",
        )
        .filter("first_tag < second_tag")
        .groupBy("first_tag", "second_tag", *pair_columns)
        .agg(*named(n_posts="sum(n_posts)", n_negative="sum(n_negative)"))
    )


def _add_wide_set_counts(pairs: DataFrame, tag_sets: DataFrame) -> DataFrame:
    wide_set_tags = tag_sets.filter("wide_set IS NOT NULL AND n_posts = 1").selectExpr(
        "wide_set", "explode(tags) AS guest", "n_negative AS missed_negative"
    )
    total_exprs = {
        "n_posts": "n_posts + int(missed_negative IS NOT NULL)",
        "n_negative": "n_negative + coalesce(missed_negative, 0)",
    }
    joined = pairs.join(wide_set_tags, ["wide_set", "guest"], "left")
    return joined.select(
        "first_tag", "second_tag", "uses_product", *named(**total_exprs)
    )


def _build_pair_blocks(tag_sets: DataFrame) -> DataFrame:
    """Split each sorted set into rows of bounded-length ``firsts`` and ``seconds`` arrays that cover all its pairs."""
    narrow_sets = tag_sets.filter(f"size(members) BETWEEN 2 AND {TILE_TAGS}")
    wide_tiles = (
        tag_sets.filter(f"size(members) > {TILE_TAGS}")
        .selectExpr("*", f"explode(sequence(1, size(members), {TILE_TAGS})) AS first")
        .selectExpr(
            "*", f"explode(sequence(first, size(members), {TILE_TAGS})) AS second"
        )
        .selectExpr(
            *COUNT_AGGS,
            f"slice(members, first, {TILE_TAGS}) AS firsts",
            f"slice(members, second, {TILE_TAGS}) AS seconds",
        )
    )
    repartitioned = wide_tiles.repartition(
        tag_sets.sparkSession.sparkContext.defaultParallelism
    )
    return narrow_sets.selectExpr(
        *COUNT_AGGS, "members AS firsts", "members AS seconds"
    ).unionByName(repartitioned)
