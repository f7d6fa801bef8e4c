"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from undertone.functions.sql import is_in, let, string_literal
from undertone.llm.documents import (
    WORD,
    quote_identifier,
    with_struct_fields,
    split_words,
)

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by are this at from have not or
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als
    le la les de des du un une et en que qui est pour par avec dans pas sur au
    el la los las de del que en y se un una por con no para su es al lo
""".split()


@dataclass(frozen=True)
class Rule:
    """A count, divided by the count ``per`` if there is one, must lie between two bounds or on them."""

    name: str
    count: str
    per: str | None = None
    at_least: float = -inf
    at_most: float = inf

    def broken(self, counts: str) -> str:
        """SQL that is true if a struct of counts breaks the rule, and null if there is nothing to divide by."""
        value = f"try_divide({counts}.{self.count}, {f'{counts}.{self.per}' if self.per else 1})"
        return f"{value} NOT BETWEEN double('{self.at_least}') AND double('{self.at_most}')"


# What any text must meet, whatever its language or kind.
BASE_RULES = (
    Rule("length", "n_words", at_least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
# After Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher", 2021, appendix A.
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.03),
    Rule("letters", "n_letter_words", per="n_words", at_least=0.8),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
    *,
    text: str = "text",
) -> DataFrame:
    """Add the counts that rules can use, the names of the ``failed_rules``, and ``kept`` if there are none.

    - ``n_words``, and ``word_chars``, the code points in them.
    - ``n_symbols``: the characters ``#*$%&|<>``.
    - ``n_stop_words``, as listed or capitalized, and ``n_letter_words``, which have a letter.
    - ``n_repeat_words``: the words in sequences of three that the text has more than once, the first included.
    - ``n_lines`` that have a word. Of these, ``n_dup_lines`` equal an earlier one, ``n_bullet_lines`` begin with a
      bullet and ``n_ellipsis_lines`` end in an ellipsis.

    Each row is judged alone and on its whole text, so this works on a stream too. A null text counts as empty: its
    counts are 0, it has no ratios, and it fails only rules on plain counts. Other languages need their own stop words.
    """
    return with_struct_fields(
        docs, expr(_verdict_sql(quote_identifier(text), rules, stop_words))
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
    *,
    text: str = "text",
) -> DataFrame:
    """The rows that ``apply_rules`` marks as kept, unchanged."""
    return docs.filter(
        f"{_verdict_sql(quote_identifier(text), rules, stop_words)}.kept"
    )


def _verdict_sql(text: str, rules: Sequence[Rule], stop_words: Iterable[str]) -> str:
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(given, '[#*$%&|<>]')",
        "n_stop_words": f"size(filter(words, w -> {is_in('w', spellings)}))",
        "n_letter_words": r"size(filter(words, w -> w RLIKE r'\p{L}'))",
        "n_repeat_words": _repeated_words_sql(),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": r"size(filter(lines, l -> l RLIKE r'^\s*[-*•‣◦▪]'))",
        "n_ellipsis_lines": r"size(filter(lines, l -> l RLIKE r'(\.\.\.|…)\s*+$'))",
    }
    unknown = {
        name for rule in rules for name in (rule.count, rule.per or rule.count)
    } - counts.keys()
    if unknown:
        raise ValueError(f"rules can use {list(counts)}, but not {sorted(unknown)}")
    checks = [
        f"if({rule.broken('counts')}, {string_literal(rule.name)}, NULL)"
        for rule in rules
    ]
    failed = f"array_compact(array({', '.join([*checks, 'string(NULL)'])}))"
    fields = ", ".join(f"counts.{name} AS {name}" for name in counts)
    body = let(
        "failed",
        failed,
        f"({fields}, failed AS failed_rules, size(failed) = 0 AS kept)",
    )
    body = let(
        "counts",
        f"({', '.join(f'bigint({count}) AS {name}' for name, count in counts.items())})",
        body,
    )
    body = let("lines", rf"filter(split(given, '\n'), l -> l RLIKE r'{WORD}')", body)
    return let(
        "given", f"coalesce({text}, '')", let("words", split_words("given"), body)
    )


def _repeated_words_sql() -> str:
    """Sorting brings equal sequences together, so a long text costs no more than its sort."""
    triples = "sort_array(transform(words, (w, i) -> (concat(w, ' ', get(words, i + 1), ' ', get(words, i + 2)), i)))"
    repeated = "filter(ts, (t, i) -> t.col1 = get(ts, i - 1).col1 OR t.col1 = get(ts, i + 1).col1)"
    return let(
        "ts",
        triples,
        f"size(array_distinct(flatten(transform({repeated}, t -> sequence(t.i, t.i + 2)))))",
    )
