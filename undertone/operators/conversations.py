"""Author profiles and interaction analysis. ``posts`` is the output of ``scoring.labelled_posts``.

Each analysis scores the posts once and materializes only the columns needed downstream. Both sides of each join
are materialized so that adaptive query execution can split skewed keys, such as popular accounts or viral posts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from undertone.functions import posts as post
from undertone.functions.posts import COMPOUND_UNITS, POSITION_COLUMNS, COUNT_AGGS
from undertone.functions.sql import named
from undertone.operators.graphs import connected_components, page_rank, find_tree_roots
from undertone.operators.sequences import (
    over_clause,
    with_running_aggregates,
    with_balanced_blocks,
)
from undertone.sources.workspace import materialize

_COUNT_SUM_AGGS = {name: f"sum({name})" for name in COUNT_AGGS}


def build_author_profiles(posts: DataFrame) -> DataFrame:
    """Summarize each author's sentiment, latest post and number of polarity changes between consecutive posts.

    Each author's timeline is split into blocks, which are aggregated separately and then merged.
    """
    order_by = ["msg_time", *POSITION_COLUMNS]
    timeline = materialize(
        posts.filter("author IS NOT NULL").selectExpr(
            "author", *order_by, f"{COMPOUND_UNITS} AS units"
        )
    )
    window = over_clause(["author", "block"], order_by)
    block_stats = (
        with_balanced_blocks(timeline, ["author"], order_by)
        .selectExpr(
            "*",
            f"lag(units < 0) {window} AS was_negative",
            f"lead(units) {window} IS NULL AS is_last",
        )
        .groupBy("author", "block")
        .agg(
            *named(
                n_posts="count(*)",
                n_negative="count_if(units < 0)",
                total="sum(units)",
                flips="count_if(was_negative != (units < 0))",
                opens_negative="bool_or(was_negative IS NULL AND units < 0)",
                closes_negative="bool_or(is_last AND units < 0)",
                last_time="max(msg_time)",
            )
        )
    )
    boundary_flip_expr = (
        f"opens_negative != lag(closes_negative) {over_clause(['author'], ['block'])}"
    )
    return (
        block_stats.selectExpr("*", f"{boundary_flip_expr} AS flips_at_seam")
        .groupBy("author")
        .agg(
            *named(
                **_COUNT_SUM_AGGS,
                mean_compound="sum(total) / sum(n_posts) / 10000",
                n_flips="sum(flips) + count_if(flips_at_seam)",
                last_time="max(last_time)",
                last_polarity="if(max_by(closes_negative, block), 'Negative', 'Positive')",
            )
        )
    )


def compute_reply_sentiment_shifts(posts: DataFrame) -> DataFrame:
    """Compare each reply's sentiment with its parent, the addressee's latest earlier post in the same topic.

    This is an as-of join: replies are sorted into the addressee's timeline and matched to the preceding post.
    """
    roles_expr = f"""array(
        (author AS account, true AS is_own), ({post.addressee("raw_text")} AS account, false AS is_own))"""
    timelines = materialize(
        posts.selectExpr(
            *POSITION_COLUMNS,
            "msg_time",
            "compound",
            "polarity",
            f"inline({roles_expr})",
        ).filter("account IS NOT NULL")
    )
    # Replies sort first on timestamp ties, so a parent is always strictly earlier.
    order_by = ["msg_time", "is_own", "partition_id", "msg_offset"]
    own_post_expr = (
        "if(is_own, (msg_time, partition_id, msg_offset, compound, polarity), NULL)"
    )
    return (
        with_running_aggregates(
            timelines,
            ["topic", "account"],
            order_by,
            {"parent": ("max", own_post_expr)},
        )
        .filter("NOT is_own AND parent IS NOT NULL")
        .selectExpr(
            *POSITION_COLUMNS,
            "polarity",
            "parent.partition_id AS parent_partition_id",
            "parent.msg_offset AS parent_offset",
            "parent.polarity AS parent_polarity",
            "compound - parent.compound AS compound_shift",
        )
    )


def _build_mention_graph(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return weighted edges from authors to the other accounts they mention, and post counts per author."""
    # Append one null target to every post so that the same pass also counts each author's posts.
    counts = materialize(
        posts.filter("author IS NOT NULL")
        .selectExpr(
            "author",
            "polarity",
            f"explode(array_append({post.mentions('raw_text')}, NULL)) AS target",
        )
        .groupBy("author", "target")
        .agg(*named(**COUNT_AGGS))
    )
    edges = counts.filter("author != target").selectExpr(
        "author AS source", "target", "n_posts AS weight"
    )
    return edges, counts.filter("target IS NULL").selectExpr(
        "author AS node", *COUNT_AGGS
    )


def compute_mention_influence(posts: DataFrame) -> DataFrame:
    """Return the PageRank and post counts of each account in the mention graph."""
    edges, author_counts = _build_mention_graph(posts)
    ranked = (
        page_rank(edges).join(author_counts, "node", "left").fillna(0, list(COUNT_AGGS))
    )
    return ranked.selectExpr("node AS account", "rank AS influence", *COUNT_AGGS)


def find_mutual_mention_groups(posts: DataFrame) -> DataFrame:
    """Return each author's mutual-mention connected component and its counts. The group ID is its smallest member."""
    edges, author_counts = _build_mention_graph(posts)
    pairs = edges.groupBy(
        *named(a="least(source, target)", b="greatest(source, target)")
    ).count()
    members = materialize(
        connected_components(pairs.filter("count = 2").drop("count")).join(
            author_counts, "node"
        )
    )
    groups = members.groupBy("component").agg(
        *named(
            group_id="min(node)",
            n_members="count(*)",
            group_posts="sum(n_posts)",
            group_negative="sum(n_negative)",
        )
    )
    return members.join(materialize(groups), "component").selectExpr(
        "node AS author", "group_id", "n_members", "group_posts", "group_negative"
    )


def summarize_repost_cascades(posts: DataFrame) -> DataFrame:
    """Return the size, depth and latest repost time of each repost cascade, keyed by its root post.

    The join key is a SHA-256 digest of the author and full text, which avoids shuffling the text.
    """
    source_digest = post.digest(
        post.reposted_author("raw_text"), post.reposted_text("raw_text")
    )
    hashed_posts = materialize(
        posts.selectExpr(
            "msg_time",
            *POSITION_COLUMNS,
            "polarity",
            f"if({post.is_repost('raw_text')}, unhex({source_digest}), NULL) AS source",
            f"if(author IS NULL, NULL, unhex({post.digest('author', 'raw_text')})) AS node",
        )
    )
    reposts = hashed_posts.filter("source IS NOT NULL").selectExpr(
        "source AS node", "msg_time AS repost_time"
    )
    originals = materialize(
        hashed_posts.join(
            materialize(reposts.select("node").distinct()), "node", "left_semi"
        )
        .groupBy(*named(signature="struct(node)"))
        .agg(
            *named(
                earliest=f"min((msg_time, {', '.join(POSITION_COLUMNS)}, polarity, source))"
            )
        )
        .select("signature.node", "earliest.*")
    )
    # Only reposted posts are included in the root search. Leaf reposts are aggregated into their parent's count.
    parents = materialize(
        reposts.join(originals, "node")
        .filter("repost_time >= msg_time")
        .groupBy(*named(original=f"struct({', '.join(originals.columns)})"))
        .agg(*named(n_reposts="count(*)", last_time="max(repost_time)"))
        .select("original.*", "n_reposts", "last_time")
    )
    parent_lookup = parents.selectExpr("node AS parent", "msg_time AS parent_time")
    forest = parents.join(
        parent_lookup, expr("source = parent AND parent_time <= msg_time"), "left"
    )
    return (
        find_tree_roots(forest.drop("source", "parent_time"))
        .groupBy("root")
        .agg(
            *named(
                origin=f"min_by(({', '.join(POSITION_COLUMNS)}, polarity), depth)",
                n_reposts="sum(n_reposts)",
                max_depth="max(depth) + 1",
                last_time="max(last_time)",
            )
        )
        .select("origin.*", "n_reposts", "max_depth", "last_time")
    )
