"""Edits to the lexicon. An edit sets a word's valence, or removes the word if its valence is null."""

from pyspark.sql import DataFrame

from undertone.functions import valence
from undertone.functions.sql import let, named
from undertone.operators.scorers import Scorer
from undertone.operators.scoring import label_terms, with_terms
from undertone.operators.word_lists import WordLists
from undertone.operators.word_table import WordTable


def merge_edits(lists: WordLists, edits: DataFrame) -> DataFrame:
    """Apply the latest edit for each word and return the lexicon with one row per word."""
    latest_edits = edits.groupBy("word").agg(
        *named(valence="max_by(valence, (edited_at, edit_id))")
    )
    unedited_valences = lists.valences.join(latest_edits, "word", "left_anti")
    merged_valences = unedited_valences.unionByName(
        latest_edits.filter("valence IS NOT NULL")
    )
    return to_lexicon(merged_valences)


def to_lexicon(valences: DataFrame) -> DataFrame:
    """Convert ``word, valence`` rows, unique by word, to the lexicon schema."""
    return valences.selectExpr(
        "monotonically_increasing_id() AS line_no", "word", "valence"
    )


def scorer_as_of(lists: WordLists, edits: DataFrame, time: str = "msg_time") -> Scorer:
    """Return a point-in-time scorer that labels each cleaned post using the lexicon as of its ``time`` column.

    The edit history is looked up per word, which avoids building lexicon snapshots.
    """
    lexicon = lists.table("lexicon")
    # A row with a null line number and valence gives a newly added word a term, but leaves it unrated.
    placeholders = edits.select("word").distinct()
    extended_lists = lists.replacing(
        lexicon=lexicon.unionByName(placeholders, allowMissingColumns=True)
    )
    deduplicated_edits = edits.groupBy("word", "edited_at").agg(
        *named(valence="max_by(valence, edit_id)")
    )
    history_expr = "sort_array(collect_list((edited_at, valence)), false)"
    history_lookup = WordTable(
        deduplicated_edits.groupBy("word").agg(*named(entry=history_expr))
    )

    as_of_term_expr = let(
        "edit",
        f"get(filter(history, entry -> entry.edited_at <= {time}), 0)",
        f"if(edit IS NULL, term, {valence.with_term_fields('term', valence='edit.valence')})",
    )
    terms_expr = f"zip_with(_terms, _histories, (term, history) -> if(history IS NULL, term, {as_of_term_expr}))"

    def scorer(posts: DataFrame) -> DataFrame:
        posts_with_history = history_lookup.look_up(
            with_terms(posts, extended_lists, "_terms"), "_terms.lemma", "_histories"
        )
        return label_terms(posts_with_history, terms_expr).drop("_terms", "_histories")

    return scorer


def get_edits_version(edits: DataFrame) -> tuple:
    """Return the row count and checksum of ``edits`` for change detection."""
    return tuple(
        edits.selectExpr(
            "count(*)", "sum(CAST(xxhash64(string(struct(*))) AS decimal(38)))"
        ).first()
    )
