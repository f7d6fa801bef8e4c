"""Pure-Python reference implementations of text cleaning, scoring with the small word lists and legacy CSV parsing."""

import math
import re
import unicodedata

from tests.building import BOOSTERS, IDIOMS, IRREGULARS, LEXICON, NEGATORS, NOUNS
from undertone.functions.text import FUSED_WORDS
from undertone.operators.word_lists import PLURAL_ENDINGS


def plain_text(raw: str) -> str:
    ascii_only = re.sub(r"[^\x00-\x7f]", " ", unicodedata.normalize("NFD", raw).lower())
    stripped = re.sub(r"https?://[^ \t-\r]+", " ", re.sub(r"@\w+", " ", ascii_only))
    return " ".join(re.findall("[a-z]{3,}", stripped))


def lemma(word: str) -> str:
    irregular = sorted(base for form, base in IRREGULARS if form == word)
    regular = [
        word.removesuffix(plural) + singular
        for plural, singular in PLURAL_ENDINGS
        if word.endswith(plural)
    ]
    return min(
        (noun for noun in [word, *(irregular or regular)] if noun in NOUNS),
        key=len,
        default=word,
    )


def lemmas(cleaned_text: str) -> list[str]:
    return [
        lemma(part)
        for word in cleaned_text.split()
        for part in ([word[:3], word[3:]] if word in FUSED_WORDS else [word])
    ]


def _valence(words: list[str], i: int) -> float:
    valence = LEXICON[words[i]]
    for distance, decay in ((1, 1), (2, 0.95), (3, 0.9)):
        if i < distance or words[i - distance] in LEXICON:
            continue
        valence += (
            BOOSTERS.get(words[i - distance], 0) * decay * (-1 if valence < 0 else 1)
        )
        valence *= -0.74 if words[i - distance] in NEGATORS else 1
        if distance == 3:
            spans = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
            phrases = (
                " ".join(words[i + first : i + last + 1])
                for first, last in spans
                if i + last < len(words)
            )
            valence = next(
                (IDIOMS[phrase] for phrase in phrases if phrase in IDIOMS), valence
            )
    preceding_words = ["", "", *words[max(i - 2, 0) : i]]
    return valence * (
        -0.74
        if preceding_words[-1] == "least" and preceding_words[-2] not in ("at", "very")
        else 1
    )


def valences(cleaned_text: str) -> list[float]:
    words = [word for word in lemmas(cleaned_text) if len(word) > 1]
    return [
        _valence(words, i) if word in LEXICON and word not in BOOSTERS else 0.0
        for i, word in enumerate(words)
    ]


def normalize_score(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 4) + 0.0


def compound(cleaned_text: str) -> float:
    return normalize_score(sum(valences(cleaned_text)))


def parse_legacy_records(content: str) -> list[list[str] | None]:
    """Parse a legacy CSV file character by character into each record's fields. An unclosed quote yields None."""
    records = []
    fields = [""]
    in_quotes = False
    is_blank = True
    pos = 0
    while pos < len(content):
        char, pos = content[pos], pos + 1
        if in_quotes and char == "\\" and content[pos : pos + 1] in ('"', "\\"):
            fields[-1], pos = fields[-1] + content[pos], pos + 1
        elif char == '"' and (in_quotes or not fields[-1]):
            in_quotes = not in_quotes
        elif in_quotes or char not in ",\n":
            fields[-1] += char
        elif char == ",":
            fields.append("")
        elif not is_blank:
            records.append(fields)
            fields = [""]
        is_blank = char == "\n" and not in_quotes
    return records if is_blank else [*records, None if in_quotes else fields]
