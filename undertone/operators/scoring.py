"""Lexicon-based scoring in a single stateless JVM pass, identical for batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from undertone.functions import valence
from undertone.functions.posts import author
from undertone.functions.sql import with_column_computed_once
from undertone.functions.text import tokenize
from undertone.functions.times import utc_date
from undertone.operators.preprocess import TOKENS_EXPR, clean_texts, decode
from undertone.operators.word_lists import WordLists


def with_terms(
    posts: DataFrame, lists: WordLists, output_col: str = "terms"
) -> DataFrame:
    """Look up the term for each token of the cleaned posts and add the array as ``output_col``."""
    return lists.terms.look_up(posts, TOKENS_EXPR, output_col)


def label_terms(posts: DataFrame, terms_expr: str = "terms") -> DataFrame:
    """Add ``compound`` and ``polarity``, given an expression for each post's array of terms."""
    scored_posts = with_column_computed_once(
        posts, "compound", valence.compound(terms_expr)
    )
    return scored_posts.selectExpr("*", f"{valence.polarity('compound')} AS polarity")


def label(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Add ``compound`` and ``polarity`` to cleaned posts. Null text yields nulls; empty text scores 0 (Positive)."""
    return label_terms(with_terms(posts, lists, "_terms"), "_terms").drop("_terms")


def label_texts(
    texts: DataFrame, lists: WordLists, text_col: str = "raw_text"
) -> DataFrame:
    """Clean and label ``text_col`` in any batch or streaming DataFrame, keeping all rows and columns."""
    return label(clean_texts(texts, lists, text_col), lists)


def label_messages(messages: DataFrame, lists: WordLists) -> DataFrame:
    """Decode, clean and label messages, keeping all rows and columns."""
    return label_texts(decode(messages), lists)


def labelled_posts(messages: DataFrame, lists: WordLists) -> DataFrame:
    """Label messages with a non-null value and add ``author`` and ``post_day``. This is the input to reports."""
    return label_messages(messages.filter("msg_value IS NOT NULL"), lists).selectExpr(
        "*", f"{author('key_text')} AS author", f"{utc_date('msg_time')} AS post_day"
    )


def label_stored_text(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Label ``cleaned_text`` as is, without repeating cleaning or stop word removal."""
    terms_df = with_terms(
        posts.withColumn("words", tokenize("cleaned_text")), lists, "_terms"
    )
    # Externally cleaned text may contain unknown one-letter words. They need a term to be excluded from token distances.
    single_letter_term = (
        f"if(length(word) = 1, {valence.with_term_fields('term', lemma='word')}, NULL)"
    )
    terms_expr = f"zip_with({TOKENS_EXPR}, _terms, (word, term) -> coalesce(term, {single_letter_term}))"
    return label_terms(terms_df, terms_expr).drop("words", "_terms")


def score(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Add the ``neg``, ``neu`` and ``pos`` proportions and the ``compound`` score to cleaned posts."""
    valences_df = with_column_computed_once(
        with_terms(posts, lists, "_terms"), "_valences", valence.valences("_terms")
    )
    return valences_df.selectExpr(
        "*", f"{valence.sentiment_proportions('_valences')} AS _shares"
    ).selectExpr(
        "* EXCEPT (_terms, _valences, _shares)",
        "_shares.*",
        f"{valence.normalize_valence(valence.total('_valences'))} AS compound",
    )


def with_opinions(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Add ``opinions``: a ``struct<word_no, lemma, valence>`` for each rated token of the cleaned posts."""
    return with_column_computed_once(
        with_terms(posts, lists, "_terms"),
        "opinions",
        valence.extract_opinions("_terms"),
    ).drop("_terms")
