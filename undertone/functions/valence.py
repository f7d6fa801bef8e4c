"""SQL expression builders that apply the sentiment scoring rules to a post's array of terms.

A term is the word list lookup result for a token: ``struct<lemma, valence, boost, negates, idioms>``, where
``idioms`` maps phrases that start with the lemma to their valence. An out-of-vocabulary token is a
null term. The rules and constants follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for
Sentiment Analysis of Social Media Text" (ICWSM 2014), limited to those that apply to cleaned text.
"""

from dataclasses import dataclass

from undertone.functions.sql import let

TERM_FIELDS = ("lemma", "valence", "boost", "negates", "idioms")

# Multiplier applied to a negated valence.
NEGATION = -0.74
# Weight of a booster one, two and three positions before the word it modifies.
BOOSTER_DECAY = (1.0, 0.95, 0.9)
# Controls how quickly the compound score approaches -1 or 1 as valences accumulate.
NORMALIZATION_ALPHA = 15
# Candidate idiom spans, as inclusive (first, last) offsets from the sentiment word. The first match is used.
IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))


@dataclass(frozen=True)
class ContextRules:
    """Flags that enable or disable individual context rules."""

    boosters: bool = True
    negators: bool = True
    idioms: bool = True


ALL_RULES = ContextRules()


def neighbour(offset: int | str) -> str:
    """Return the term at index ``i + offset`` of the ``context`` array, or null if out of bounds."""
    return f"get(context, i + {offset})"


def with_term_fields(term: str, **fields: str) -> str:
    """Return a copy of ``term`` with the given fields replaced or added."""
    merged = {name: f"{term}.{name}" for name in TERM_FIELDS} | fields
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in merged.items())})"
    )


def _is_scored(term: str) -> str:
    """Check whether a term is scored. One-letter lemmas are skipped and do not count toward term distances."""
    return f"coalesce(length({term}.lemma) > 1, true)"


def idiom_valence() -> str:
    """Return the valence of the first idiom matched around ``context[i]``, or null if none matches."""
    lookups = []
    for first, last in IDIOM_SPANS:
        phrase = " || ' ' || ".join(
            f"{neighbour(offset)}.lemma" for offset in range(first, last + 1)
        )
        lookups.append(f"{neighbour(first)}.idioms[{phrase}]")
    return f"coalesce({', '.join(lookups)})"


def apply_modifiers(base_valence: str, boost: str, factor: str) -> str:
    """Adjust ``base_valence`` for each of the three terms before index ``i``, nearest first.

    ``boost`` and ``factor`` are the additive and multiplicative adjustments for the term at ``distance``.
    Terms that have their own valence are skipped.
    """
    decay = (
        f"array({', '.join(f'{weight}D' for weight in BOOSTER_DECAY)})[distance - 1]"
    )
    preceding_term = neighbour("-distance")
    return f"""aggregate(array(1, 2, 3), {base_valence}, (so_far, distance) -> if(
        {preceding_term} IS NULL OR {preceding_term}.valence IS NOT NULL,
        so_far,
        (so_far + if(so_far < 0, -1, 1) * {boost} * {decay}) * {factor}))"""


def least_factor() -> str:
    """Return a multiplier that negates ``context[i]`` after "least", except in "at least" or "very least"."""
    is_exempt = f"coalesce({neighbour(-2)}.lemma IN ('at', 'very'), false)"
    return f"if({neighbour(-1)}.lemma = 'least' AND NOT {is_exempt}, {NEGATION}D, 1D)"


def _contextual_valence(rules: ContextRules) -> str:
    """Return the context-adjusted valence of the sentiment word ``term`` at ``context[i]``."""
    preceding_term = neighbour("-distance")
    valence = apply_modifiers(
        "term.valence",
        boost=f"coalesce({preceding_term}.boost, 0D)" if rules.boosters else "0D",
        factor=(
            f"if({preceding_term}.negates, {NEGATION}D, 1D)" if rules.negators else "1D"
        ),
    )
    if rules.idioms:
        valence = f"coalesce(if(i >= 3 AND {neighbour(-3)}.valence IS NULL, {idiom_valence()}, NULL), {valence})"
    return f"{valence} * {least_factor()}"


def _map_rated_terms(terms: str, expression: str, rules: ContextRules) -> str:
    """Map each scored term, in order, to ``expression`` if it has a valence and is not a booster, else to null."""
    is_rated = "term.valence IS NOT NULL" + (
        " AND term.boost IS NULL" if rules.boosters else ""
    )
    return let(
        "context",
        f"filter({terms}, term -> {_is_scored('term')})",
        f"transform(context, (term, i) -> if({is_rated}, {expression}, NULL))",
    )


def valences(terms: str, rules: ContextRules = ALL_RULES) -> str:
    """Return each scored term's context-adjusted valence, in order, with null for boosters and unrated terms."""
    return _map_rated_terms(terms, _contextual_valence(rules), rules)


def extract_opinions(terms: str) -> str:
    """Return a ``struct<word_no, lemma, valence>`` per rated term, where ``word_no`` is its index in ``terms``."""
    positions = f"filter(sequence(0, size(all_terms) - 1), place -> {_is_scored('get(all_terms, place)')})"
    opinion = f"struct(places[i] AS word_no, term.lemma AS lemma, {_contextual_valence(ALL_RULES)} + 0D AS valence)"
    opinions = f"array_compact({_map_rated_terms('all_terms', opinion, ALL_RULES)})"
    return let("all_terms", terms, let("places", positions, opinions))


def total(values: str) -> str:
    """Sum an array of valences, treating nulls as zero."""
    return f"aggregate({values}, 0D, (so_far, value) -> so_far + coalesce(value, 0D))"


def normalize_valence(valence_sum: str) -> str:
    """Normalize a valence sum to [-1, 1], rounded to four decimal places."""
    return let(
        "s", valence_sum, f"round(s / sqrt(s * s + {NORMALIZATION_ALPHA}), 4) + 0D"
    )


def compound(terms: str, rules: ContextRules = ALL_RULES) -> str:
    """Compute a post's compound sentiment score, in [-1, 1]."""
    return normalize_valence(total(valences(terms, rules)))


def sentiment_proportions(values: str, emphasis: str = "0D") -> str:
    """Return sentiment proportions as ``struct<neg, neu, pos>``, adding ``emphasis`` to the dominant polarity."""
    raw_weights = f"""struct(
        aggregate(felt, 0D, (so_far, value) -> if(value < 0, so_far + 1 - value, so_far)) AS neg,
        array_size({values}) - array_size(felt) AS neu,
        aggregate(felt, 0D, (so_far, value) -> if(value > 0, so_far + 1 + value, so_far)) AS pos)"""
    weights = {
        "neg": f"(mass.neg + if(mass.neg > mass.pos, {emphasis}, 0D))",
        "neu": "mass.neu",
        "pos": f"(mass.pos + if(mass.pos > mass.neg, {emphasis}, 0D))",
    }
    # Every token has a weight of at least 1, so the lower bound only applies to posts with no tokens.
    total_weight = f"greatest({' + '.join(weights.values())}, 1D)"
    return let(
        "mass",
        let("felt", f"filter({values}, value -> value != 0)", raw_weights),
        f"struct({', '.join(f'{weight} / {total_weight} AS {name}' for name, weight in weights.items())})",
    )


def polarity(score: str, threshold: float = 0) -> str:
    """Map a score to its label. There is no neutral label: a score equal to the threshold is Positive."""
    return f"CASE WHEN {score} >= {threshold} THEN 'Positive' WHEN {score} < {threshold} THEN 'Negative' END"
