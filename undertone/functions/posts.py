"""SQL expression builders that extract a post's author, hashtags, mentions, links and reposted text."""

from string import ascii_lowercase, ascii_uppercase

# The columns that identify a message.
POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")

HAS_VALID_LABEL = "polarity IN ('Positive', 'Negative')"

# Standard aggregations for labelled posts. Compound scores have four decimal places, so scaling them to
# integers makes the sum exact and independent of row order.
COMPOUND_UNITS = "bigint(rint(compound * 10000))"
COUNT_AGGS = {"n_posts": "count(*)", "n_negative": "count_if(polarity = 'Negative')"}
SENTIMENT_AGGS = {
    **COUNT_AGGS,
    "mean_compound": f"sum({COMPOUND_UNITS}) / count(*) / 10000",
}

_REPOST_PREFIX = r"\ART @(\w+): "


def author(key_text: str) -> str:
    """Return the handle from a message key, lowercasing only A-Z. A null or empty key returns null."""
    return f"if({key_text} = '', NULL, translate({key_text}, '{ascii_uppercase}', '{ascii_lowercase}'))"


def _extract_prefixed_names(prefix: str, text: str) -> str:
    return rf"array_distinct(transform(regexp_extract_all({text}, r'{prefix}(\w+)'), name -> lower(name)))"


def hashtags(text: str) -> str:
    """Extract distinct hashtags, lowercased and without the ``#``."""
    return _extract_prefixed_names("#", text)


def mentions(text: str) -> str:
    """Extract distinct mentioned handles, lowercased and without the ``@``."""
    return _extract_prefixed_names("@", text)


def addressee(text: str) -> str:
    """Extract the handle from a leading mention, or return null if the text is not a reply."""
    return rf"lower(substr(regexp_substr({text}, r'\A@\w+'), 2))"


def is_repost(text: str) -> str:
    """Check whether the text starts with a complete ``RT @handle: `` prefix."""
    return f"{text} RLIKE r'{_REPOST_PREFIX}'"


def reposted_author(text: str) -> str:
    """Extract the lowercased handle from the repost prefix."""
    return f"lower(regexp_extract({text}, r'{_REPOST_PREFIX}'))"


def reposted_text(text: str) -> str:
    """Strip the outermost repost prefix."""
    return f"regexp_replace({text}, r'{_REPOST_PREFIX}', '')"


def link_hosts(text: str) -> str:
    """Extract distinct URL hosts, lowercased and without a leading ``www.`` or trailing dots."""
    # Match the host with a lookahead, because the next URL's scheme may start inside it.
    hosts = f"regexp_extract_all({text}, '(?i)https?://(?=([a-z0-9.-]+))')"
    normalized_host = (
        r"regexp_replace(trim(TRAILING '.' FROM lower(host)), r'\Awww\.', '')"
    )
    return f"array_remove(array_distinct(transform({hosts}, host -> {normalized_host})), '')"


def digest(*fields: str) -> str:
    """Compute a SHA-256 hex digest over string or binary fields. Null and empty values hash differently."""
    length_prefixed = [
        f"coalesce(binary(octet_length({field}) || ':') || binary({field}), binary('-'))"
        for field in fields
    ]
    return f"sha2(concat({', '.join(length_prefixed)}), 256)"
