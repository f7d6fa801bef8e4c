"""Read word lists from their published plain-text formats."""

from pyspark.sql import DataFrame, SparkSession

_FIRST_FIELD = r"split_part(line, '\t', 1)"
_SECOND_FIELD = r"double(split_part(line, '\t', 2))"
_FIRST_WORD = "split_part(line, ' ', 1)"

# SQL expressions that parse a line into table rows, keyed by word list name.
_COLUMN_EXPRS_BY_LIST = {
    "stop_words": ["trim(line) AS word"],
    "negators": ["trim(line) AS word"],
    "lexicon": [
        "bigint(place + 1) AS line_no",
        f"{_FIRST_FIELD} AS word",
        f"{_SECOND_FIELD} AS valence",
    ],
    "boosters": [f"{_FIRST_FIELD} AS word", f"{_SECOND_FIELD} AS boost"],
    "idioms": [f"{_FIRST_FIELD} AS phrase", f"{_SECOND_FIELD} AS valence"],
    "nouns": [f"{_FIRST_WORD} AS word"],
    "irregulars": [
        f"{_FIRST_WORD} AS form",
        r"explode(regexp_extract_all(line, r' (\S+)')) AS lemma",
    ],
}


def read_word_file(spark: SparkSession, list_name: str, path: str) -> DataFrame:
    """Parse the text file at ``path`` as the word list ``list_name``, skipping empty and indented lines.

    Lexicon, booster and idiom files have a tab-separated entry and number on each line, as in VADER's lexicon.
    Noun files start each line with a noun, and irregulars files with a form followed by its lemmas, as in
    WordNet's ``index.noun`` and ``noun.exc``. Stop word and negator files have one word per line.
    """
    df = spark.read.text(path, wholetext=True).selectExpr(
        r"posexplode(split(value, r'\r?\n')) AS (place, line)"
    )
    return (
        df.filter("line != '' AND NOT startswith(line, ' ')")
        .selectExpr(*_COLUMN_EXPRS_BY_LIST[list_name])
        .distinct()
    )
