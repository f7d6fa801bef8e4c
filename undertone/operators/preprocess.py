"""Decode, clean and tokenize messages for scoring. Preprocessing preserves all rows and needs no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr

from undertone.functions.sql import is_in, named
from undertone.functions.text import FUSED_WORDS, decode_utf8, extract_words
from undertone.operators.word_lists import WordLists

# The ``words`` column with each word in ``FUSED_WORDS`` split into two tokens.
TOKENS_EXPR = f"""flatten(transform(words, word -> if(
    {is_in("word", FUSED_WORDS)}, array(left(word, 3), substr(word, 4)), array(word))))"""


def decode(messages: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``raw_text`` by decoding the message key and value as UTF-8."""
    return messages.withColumns(
        {"key_text": decode_utf8("msg_key"), "raw_text": decode_utf8("msg_value")}
    )


def clean_texts(
    texts: DataFrame, lists: WordLists, text_col: str = "raw_text"
) -> DataFrame:
    """Normalize ``text_col`` and remove stop words, adding the ``words`` array and the ``cleaned_text`` string."""
    words_df = lists.drop_stop_words(
        texts.withColumn("words", extract_words(text_col)), "words"
    )
    return words_df.withColumn("cleaned_text", expr("array_join(words, ' ')"))


def with_timestamp(df: DataFrame, time_col: str | None = None) -> DataFrame:
    """Add ``stamped_at`` from ``time_col``, defaulting to the processing time, which is constant within a batch."""
    return df.withColumn(
        "stamped_at", col(time_col) if time_col else current_timestamp()
    )


def preprocess(
    messages: DataFrame, lists: WordLists, time_col: str | None = None
) -> DataFrame:
    """Prepare messages for any scorer: decode, clean and timestamp them."""
    return with_timestamp(clean_texts(decode(messages), lists), time_col)


def explode_tokens(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode cleaned posts into one row per token, with ``keep_cols``, ``word_no`` and ``word``."""
    return posts.selectExpr(*keep_cols, f"posexplode({TOKENS_EXPR}) AS (word_no, word)")


def lemmatize(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Add ``lemmas``, the noun lemma of each token, and ``n_changed``, the number of tokens that changed."""
    lemmas_df = lists.lemmas.look_up(
        posts.selectExpr("*", f"{TOKENS_EXPR} AS _tokens"), "_tokens", "_changed"
    )
    return lemmas_df.selectExpr(
        "* EXCEPT (_tokens, _changed)",
        "zip_with(_changed, _tokens, (lemma, word) -> coalesce(lemma, word)) AS lemmas",
        "array_size(array_compact(_changed)) AS n_changed",
    )


def count_lemmas(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Return ``word, lemma, n``: each distinct token in the cleaned posts with its lemma and frequency."""
    word_counts = explode_tokens(posts).groupBy("word").agg(*named(n="count(*)"))
    return word_counts.join(lists.forms, "word", "left").selectExpr(
        "word", "coalesce(noun, word) AS lemma", "n"
    )
