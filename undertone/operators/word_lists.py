"""Word lists used for cleaning and scoring, and the lookup tables derived from them."""

import json
from collections.abc import Callable
from functools import cached_property, lru_cache, partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from undertone.functions.sql import is_in, named
from undertone.functions.valence import TERM_FIELDS
from undertone.operators.word_table import WordTable
from undertone.sources import files
from undertone.sources.tables import SCHEMAS, read_table

LIST_NAMES = (
    "stop_words",
    "nouns",
    "irregulars",
    "lexicon",
    "boosters",
    "negators",
    "idioms",
)

# (plural, singular) suffix pairs for regular English nouns, in priority order.
PLURAL_ENDINGS = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)

# Maximum number of stop words to inline as literals in the filter expression.
MAX_LISTED_STOP_WORDS = 5_000

# Applies the suffix rules in reverse to generate each noun's plurals, so the result is corpus-independent.
_WORD_FORMS_SQL = """
WITH candidates AS (
    SELECT word, word AS lemma, 0 AS preference, false AS by_ending, false AS irregular FROM {nouns}
    UNION ALL
    SELECT form, nouns.word, 1, false, true
    FROM {irregulars} irregulars LEFT JOIN {nouns} nouns ON irregulars.lemma = nouns.word
    UNION ALL
    SELECT left(word, length(word) - length(singular)) || plural, word, 2 + place, true, false
    FROM {nouns} LATERAL VIEW posexplode(from_json(:endings, 'map<string, string>')) AS place, plural, singular
    WHERE endswith(word, singular)
)
SELECT word, if(
    bool_or(irregular),
    min((length(lemma), preference, lemma)) FILTER (WHERE lemma IS NOT NULL AND NOT by_ending),
    min((length(lemma), preference, lemma))
).lemma AS noun
FROM candidates
GROUP BY word
HAVING noun IS NOT NULL
"""

# One row per lemma referenced by a scoring rule.
_LEMMA_ATTRIBUTES_SQL = """
WITH facts (lemma, line_no, valence, boost, negates, idiom) AS (
    SELECT word, line_no, valence, NULL, false, NULL FROM {lexicon}
    UNION ALL SELECT word, NULL, NULL, boost, false, NULL FROM {boosters}
    UNION ALL SELECT word, NULL, NULL, NULL, true, NULL FROM {negators}
    UNION ALL SELECT word, NULL, NULL, NULL, false, if(place = 0, (phrase, valence), NULL)
              FROM {idioms} LATERAL VIEW posexplode(split(phrase, ' ')) AS place, word
    UNION ALL SELECT explode(array('at', 'least', 'very')), NULL, NULL, NULL, false, NULL
)
SELECT lemma, max_by(valence, line_no) AS valence, max(boost) AS boost, bool_or(negates) AS negates,
       if(count(idiom) > 0, map_from_entries(collect_list(idiom)), NULL) AS idioms
FROM facts
GROUP BY lemma
"""

# Known noun forms map to their lemma; all other words map to themselves.
_TERMS_SQL = """
WITH spellings AS (
    SELECT coalesce(word, lemma) AS word, coalesce(noun, lemma) AS lemma
    FROM {forms} FULL JOIN {facts} ON word = lemma
)
SELECT word, (lemma, valence, boost, negates, idioms) AS entry
FROM spellings LEFT JOIN {facts} USING (lemma)
WHERE negates IS NOT NULL OR length(lemma) <= 1 OR length(word) = 1
"""


class WordLists:
    """The seven word lists and their derived lookup tables, each loaded lazily and cached."""

    def __init__(self, spark: SparkSession, load: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = lru_cache(maxsize=None)(load)

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "WordLists":
        """Build word lists from DataFrames. Stop words default to Spark's English list, the others to empty."""
        return cls(spark, partial(_load_default_list, spark)).replacing(**tables)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "WordLists":
        """Load word lists from a data folder. They are cached per session until any list's files change."""
        return _load_stored_lists(
            spark,
            folder,
            files.get_fingerprint(
                spark, f"{folder}/{{{','.join(LIST_NAMES)}}}.parquet"
            ),
        )

    def replacing(self, **tables: DataFrame) -> "WordLists":
        """Return a copy with the given lists overridden."""
        if unknown := sorted(set(tables) - set(LIST_NAMES)):
            raise ValueError(
                f"unknown word lists {unknown}; expected some of {LIST_NAMES}"
            )
        return WordLists(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    def _query(self, sql: str, *table_names: str, **parameters: str) -> DataFrame:
        return self.spark.sql(
            sql, parameters, **{name: self.table(name) for name in table_names}
        )

    @cached_property
    def valences(self) -> DataFrame:
        """The lexicon as ``word, valence``, deduplicated by keeping each word's highest ``line_no``."""
        return (
            self.table("lexicon")
            .groupBy("word")
            .agg(*named(valence="max_by(valence, line_no)"))
        )

    @cached_property
    def forms(self) -> DataFrame:
        """Every known noun form and its shortest matching lemma, as ``word, noun``.

        Irregular forms use only their listed lemmas, never those derived from the regular suffix rules.
        """
        return self._query(
            _WORD_FORMS_SQL,
            "nouns",
            "irregulars",
            endings=json.dumps(dict(PLURAL_ENDINGS)),
        )

    @cached_property
    def lemma_facts(self) -> DataFrame:
        """Term attributes for each lemma in the lexicon, boosters, negators or idioms."""
        return self._query(
            _LEMMA_ATTRIBUTES_SQL, "lexicon", "boosters", "negators", "idioms"
        )

    @cached_property
    def lemmas(self) -> WordTable:
        """Lookup from word to lemma, for words that differ from their lemma."""
        return WordTable(
            self.forms.filter("word != noun").selectExpr("word", "noun AS entry")
        )

    @cached_property
    def subjects(self) -> WordTable:
        """Lookup from word to lemma, limited to subjects: non-lexicon nouns longer than one letter."""
        lexicon_words = self.table("lexicon").selectExpr("word AS noun")
        subject_forms = self.forms.filter("length(noun) > 1").join(
            lexicon_words, "noun", "left_anti"
        )
        return WordTable(subject_forms.selectExpr("word", "noun AS entry"))

    @cached_property
    def terms(self) -> WordTable:
        """Lookup from word to its lemma's term, giving the lemma and its scoring attributes in one step."""
        return WordTable(
            self.spark.sql(_TERMS_SQL, forms=self.forms, facts=self.lemma_facts)
        )

    @cached_property
    def verbatim_terms(self) -> WordTable:
        """Exact-match lookup from word to term, without lemmatization."""
        return WordTable(
            self.lemma_facts.selectExpr("lemma AS word", "struct(*) AS entry")
        )

    @cached_property
    def caseless_terms(self) -> WordTable:
        """Case-insensitive term lookup keyed by lowercase word. The lowercase variant takes precedence."""
        case_variants = self.lemma_facts.groupBy(*named(word="lower(lemma)"))
        return WordTable(
            case_variants.agg(
                *named(entry=f"max_by(({', '.join(TERM_FIELDS)}), lemma)")
            )
        )

    @cached_property
    def _stop_words(self) -> list[str] | WordTable:
        words = self.table("stop_words").selectExpr("lower(word) AS word")
        head = words.take(MAX_LISTED_STOP_WORDS + 1)
        if len(head) <= MAX_LISTED_STOP_WORDS:
            return sorted({row.word for row in head})
        return WordTable(words.distinct().selectExpr("word", "true AS entry"))

    def drop_stop_words(self, df: DataFrame, words: str) -> DataFrame:
        """Remove stop words from the array column ``words``, which must contain lowercase tokens."""
        if isinstance(self._stop_words, WordTable):
            return self._stop_words.look_up(df, words, "_stop").selectExpr(
                f"* EXCEPT ({words}, _stop)",
                f"filter({words}, (word, i) -> _stop[i] IS NULL) AS {words}",
            )
        filter_expr = f"filter({words}, word -> NOT {is_in('word', self._stop_words)})"
        return df.selectExpr(f"* EXCEPT ({words})", f"{filter_expr} AS {words}")


@lru_cache(maxsize=4)
def _load_stored_lists(spark: SparkSession, folder: str, _version: tuple) -> WordLists:
    return WordLists(spark, partial(read_table, spark, folder))


def _load_default_list(spark: SparkSession, name: str) -> DataFrame:
    words = (
        StopWordsRemover.loadDefaultStopWords("english") if name == "stop_words" else []
    )
    return spark.createDataFrame([(word,) for word in words], SCHEMAS[name])
