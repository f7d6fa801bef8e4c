"""Functions for decoding, cleaning and tokenizing text columns. All of them propagate nulls."""

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat,
    contains,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    when,
)

_MENTION = r"@\w+"
_LINK = r"https?://\S+"
# Three or more letters. Java's regex engine matches this form faster than a {3,} quantifier.
_WORD = "[a-z][a-z][a-z]+"

# Informal two-word contractions. Each is split after its third letter.
FUSED_WORDS = ("gimme", "gonna", "gotta", "lemme", "wanna")

# Spark has no Unicode normalization, but only decompositions that begin with an ASCII character matter.
_DECOMPOSED = {
    char: parts
    for char in map(chr, range(0x80, 0xD800))
    if (parts := unicodedata.normalize("NFD", char))[0].isascii()
}
_ACCENTED = {char: parts[0] for char, parts in _DECOMPOSED.items() if len(parts) > 1}
_LOOKALIKES = {char: parts for char, parts in _DECOMPOSED.items() if len(parts) == 1}


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with one U+FFFD."""
    return make_valid_utf8(_to_column(data).cast("string"))


def _fold_to_ascii(piece: Column) -> Column:
    """Apply ASCII folding to either a run of ASCII characters or a single non-ASCII character."""
    accented = "".join(_ACCENTED)
    lookalikes = "".join(_LOOKALIKES)
    base_letter = translate(piece, accented, "".join(_ACCENTED.values()))
    ascii_equivalent = translate(piece, lookalikes, "".join(_LOOKALIKES.values()))
    return (
        when(F.ascii(piece) < 0x80, piece)
        .when(contains(lit(accented), piece), concat(base_letter, lit(" ")))
        .when(contains(lit(lookalikes), piece), ascii_equivalent)
        .otherwise(" ")
    )


def fold_ascii(text: Column | str) -> Column:
    """Lowercase text and fold it to ASCII, replacing characters that have no ASCII equivalent with spaces.

    An accented letter becomes its base letter followed by a space. Pure ASCII text skips folding, and other
    text incurs the folding cost only for its non-ASCII characters.
    """
    text = _to_column(text)
    pieces = regexp_extract_all(text, lit(r"(?s)[\x00-\x7f]+|."), 0)
    folded = array_join(transform(pieces, _fold_to_ascii), "")
    return lower(when(length(text) == octet_length(text), text).otherwise(folded))


def strip_mentions(text: Column | str) -> Column:
    """Replace each ``@handle`` with a space, even in the middle of a word."""
    return regexp_replace(text, _MENTION, " ")


def strip_urls(text: Column | str) -> Column:
    """Replace each URL, from ``http://`` or ``https://`` to the next whitespace, with a space."""
    return regexp_replace(text, _LINK, " ")


def keep_letters(text: Column | str) -> Column:
    """Replace each character outside a-z with a space."""
    return regexp_replace(text, "[^a-z]", " ")


def drop_short_words(text: Column | str) -> Column:
    """Replace each one- or two-character word with a space."""
    return regexp_replace(text, r"(?<!\w)\w\w?(?!\w)", " ")


def squeeze_spaces(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"\s+", " "))


def extract_words(text: Column | str) -> Column:
    """Extract an array of lowercase ASCII words of three or more letters, excluding mentions and URLs."""
    return regexp_extract_all(
        strip_urls(strip_mentions(fold_ascii(text))), lit(_WORD), 0
    )


def clean_text(text: Column | str) -> Column:
    """Join ``extract_words`` into one string. Equivalent to chaining the six cleaning steps, in fewer passes."""
    return join_tokens(extract_words(text))


def tokenize(text: Column | str) -> Column:
    """Split text on spaces and drop empty tokens. Empty text returns an empty array."""
    return array_remove(split(text, " "), "")


def join_tokens(tokens: Column | str) -> Column:
    """Join tokens with single spaces."""
    return array_join(tokens, " ")


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Remove stop words case-insensitively, preserving token order and duplicates."""
    normalized_stop_words = sorted({word.lower() for word in stop_words})
    return F.filter(tokens, lambda token: ~lower(token).isin(normalized_stop_words))
