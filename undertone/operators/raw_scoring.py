"""Score raw post text, including the rules that depend on features removed by cleaning.

In addition to the rules in ``functions.valence``, this handles emoticons, all-caps words, exclamation and
question marks, "n't" contractions, "kind of", "never so" and contrastive "but".
"""

from string import punctuation

from pyspark.sql import DataFrame

from undertone.functions import valence
from undertone.functions.sql import with_column_computed_once, let, string_literal
from undertone.functions.valence import NEGATION, neighbour
from undertone.operators.word_lists import WordLists

# Empirical emphasis weights from the paper cited in ``functions.valence``.
CAPITALS_BOOST = 0.733
DAMPENER_BOOST = -0.293
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
# Multipliers for "never so" and "never this" when "never" is two or three tokens back, respectively.
NEVER_SO_MULTIPLIERS = (1.5, 1.25)
_RULE_WORDS = ("kind", "never", "of", "so", "sort", "this")

# Two or more consecutive non-whitespace characters.
_TOKEN_PATTERN = r"[^\s\p{Z}][^\s\p{Z}]+"
_PUNCTUATION_LITERAL = string_literal(punctuation + "…“”‘")


def _with_raw_terms(texts: DataFrame, lists: WordLists, text_col: str) -> DataFrame:
    """Add whitespace-delimited tokens (``_pieces``), their lowercase lookup ``_keys`` and the matching ``_terms``.

    Surrounding punctuation is stripped from a key unless at most one character would remain, as with emoticons.
    """
    tokens_expr = (
        f"""regexp_extract_all(replace({text_col}, '’', "'"), r'{_TOKEN_PATTERN}', 0)"""
    )
    is_bounded_by_letters = (
        "ascii(piece) BETWEEN 97 AND 122 AND ascii(right(piece, 1)) BETWEEN 97 AND 122"
    )
    trimmed_expr = let(
        "bare",
        f"trim(BOTH {_PUNCTUATION_LITERAL} FROM piece)",
        "if(length(bare) > 1, bare, piece)",
    )
    keys_expr = f"transform(transform(_pieces, piece -> lower(piece)), piece -> if({is_bounded_by_letters}, piece, {trimmed_expr}))"
    tokenized_df = texts.selectExpr("*", f"{tokens_expr} AS _pieces").selectExpr(
        "*", f"{keys_expr} AS _keys"
    )
    return lists.caseless_terms.look_up(tokenized_df, "_keys", "_terms")


def _context_terms_expr() -> str:
    """Return SQL that extends ``_terms`` with the contractions and rule words missing from the word lists."""
    is_contraction = """endswith(key, "n't")"""
    is_rule_word = f"{is_contraction} OR array_contains(array{_RULE_WORDS}, key)"
    rule_term_expr = valence.with_term_fields(
        "term", lemma="key", negates=f"term.negates IS TRUE OR {is_contraction}"
    )
    return f"zip_with(_keys, _terms, (key, term) -> if({is_rule_word}, {rule_term_expr}, term))"


def _valences_expr() -> str:
    """Return SQL for the context-adjusted valence of each token."""
    preceding_term = neighbour("-distance")

    def is_all_caps(token: str) -> str:
        return f"({token} != lower({token}) AND {token} = upper({token}) AND {token} RLIKE r'\\p{{L}}\\p{{L}}')"

    def caps_boost_expr(offset: str) -> str:
        return f"if(post.has_quiet_words AND {is_all_caps(f'_pieces[i + {offset}]')}, {CAPITALS_BOOST}D, 0D)"

    def is_hedge(offset: str) -> str:
        return f"({neighbour(offset)}.lemma IN ('kind', 'sort') AND {neighbour(f'{offset} + 1')}.lemma <=> 'of')"

    is_never_so = f"""distance > 1 AND {preceding_term}.lemma = 'never'
        AND ({neighbour(-1)}.lemma IN ('so', 'this') OR {neighbour("1 - distance")}.lemma IN ('so', 'this'))"""
    modified_valence = valence.apply_modifiers(
        f"term.valence + signum(term.valence) * {caps_boost_expr('0')}",
        boost=f"""if({is_hedge("-distance - 1")}, {DAMPENER_BOOST}D,
            coalesce({preceding_term}.boost + signum({preceding_term}.boost) * {caps_boost_expr("-distance")}, 0D))""",
        factor=f"""CASE
            WHEN {is_never_so} THEN if(distance = 2, {NEVER_SO_MULTIPLIERS[0]}D, {NEVER_SO_MULTIPLIERS[1]}D)
            WHEN {preceding_term}.negates THEN {NEGATION}D
            ELSE 1D END""",
    )
    contrast_factor = f"CASE WHEN post.but_at < 0 THEN 1D WHEN i < post.but_at THEN {BEFORE_BUT}D ELSE {AFTER_BUT}D END"
    valence_expr = f"coalesce({valence.idiom_valence()}, {modified_valence}) * {valence.least_factor()} * {contrast_factor}"
    is_rated = (
        f"term.valence IS NOT NULL AND term.boost IS NULL AND NOT {is_hedge('0')}"
    )
    post_features = f"""struct(
        exists(_pieces, piece -> NOT {is_all_caps("piece")}) AS has_quiet_words,
        array_position(_keys, 'but') - 1 AS but_at)"""
    return let(
        "post",
        post_features,
        let(
            "context",
            _context_terms_expr(),
            f"transform(context, (term, i) -> if({is_rated}, {valence_expr}, NULL))",
        ),
    )


def _punctuation_emphasis_expr(text_col: str) -> str:
    """Return SQL for the sentiment intensity added by exclamation and question marks."""
    n_exclamations, n_questions = (
        f"octet_length({text_col}) - octet_length(replace({text_col}, '{mark}'))"
        for mark in "!?"
    )
    return f"""least({n_exclamations}, {MAX_EXCLAMATIONS}) * {EXCLAMATION_BOOST}D + CASE
        WHEN {n_questions} > 3 THEN {MANY_QUESTIONS_BOOST}D
        WHEN {n_questions} > 1 THEN ({n_questions}) * {QUESTION_BOOST}D
        ELSE 0D END"""


def score_raw(
    texts: DataFrame, lists: WordLists, text_col: str = "raw_text"
) -> DataFrame:
    """Add ``neg``, ``neu``, ``pos``, ``compound`` and ``polarity`` for the raw text in ``text_col``."""
    valences_df = with_column_computed_once(
        _with_raw_terms(texts, lists, text_col), "_valences", _valences_expr()
    ).selectExpr(
        "* EXCEPT (_pieces, _keys, _terms)",
        f"{valence.total('_valences')} AS _sum",
        f"{_punctuation_emphasis_expr(text_col)} AS _emphasis",
    )
    # Round so that floating-point error does not trigger emphasis when the valences cancel out.
    emphasized_sum = "_sum + signum(round(_sum, 9)) * _emphasis"
    return valences_df.selectExpr(
        "* EXCEPT (_valences, _sum, _emphasis)",
        f"{valence.sentiment_proportions('_valences', '_emphasis')} AS _shares",
        f"{valence.normalize_valence(emphasized_sum)} AS compound",
    ).selectExpr(
        "* EXCEPT (_shares)", "_shares.*", f"{valence.polarity('compound')} AS polarity"
    )
