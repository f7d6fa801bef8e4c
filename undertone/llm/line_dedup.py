"""Remove exact and near-duplicate lines from a corpus with a deletion-neighbourhood join, using only Spark built-ins.

A *variant* of a line has one gap per allowed edit and is tagged with the gap positions. Each gap deletes zero or one
characters. Two lines are within the maximum edit distance if and only if they share a variant (Bocek, Hunt and Stiller,
"Fast Similarity Search in Large Dictionaries", 2007). All lines with the same variant are within that distance of each
other, so each is compared only with the earliest, which avoids pairwise comparison.

Even with one gap, a line has two variants per character. To prune variants that cannot match another line, the gap's
range is narrowed iteratively: to half of the line, to successively smaller blocks, then to one character. A block is
refined only if another line matches outside it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from undertone.functions.sql import let, named
from undertone.llm.documents import (
    IDENTITY_COLUMNS,
    WORD,
    hint_shuffle_hash,
    identity_columns,
    quote_identifier,
    join_results,
)
from undertone.sources.workspace import materialize, materialize_result

# Each sub-block and each variant costs one pass over its block. These limits keep the cost linear in the line length.
MOST_PARTS, LONGEST_BLOCK = 32, 256
_LINE_POSITION = "(id, text_hash, line_no) AS place"
_DELETED = "explode(array(0, 1)) AS deleted"
_LINE_HASHES = ["hash_a", "hash_b"]


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 16,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``kept_text``, the text without duplicate lines, and ``removed_lines``, their zero-based line numbers.

    Lines are split on line feeds and ordered by document id, then line number. A line is a duplicate if it equals an
    earlier line, or if both have at least ``min_chars`` characters and their Levenshtein distance is at most
    ``max_edits``. This holds even if the earlier line is itself removed. Blank lines are always kept. The cost per line
    is O(length ** max_edits), so values above 1 are only practical for corpora of short lines.

    Every row is preserved, even if all its lines are removed, and null text stays null. Null ids sort last, and ties on
    id are broken by text hash. Rows with the same id and text are treated as one document and get the same result.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = docs.select(
        *identity_columns(key, text), col(quote_identifier(text)).alias("text")
    )
    dupes = materialize_result(
        lambda: _find_duplicate_lines(texts, max_edits, min_chars)
    )
    return join_results(
        docs,
        dupes,
        key,
        text,
        lambda row: _remove_lines(quote_identifier(text), f"{row}.numbers"),
    )


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the ``IDENTITY_COLUMNS`` of each document with duplicate lines, and the line ``numbers`` to remove."""
    lines = materialize(
        texts.selectExpr(
            *IDENTITY_COLUMNS, r"posexplode(split(text, '\n')) AS (line_no, line)"
        )
        .filter(f"line RLIKE r'{WORD}'")
        .selectExpr(
            _LINE_POSITION,
            "xxhash64(line) AS hash_a",
            "xxhash64(1, line) AS hash_b",
            f"if({max_edits} > 0 AND length(line) >= {min_chars}, {_prefix_suffix_hashes('line')}, NULL) AS halves",
        )
    )
    distinct_lines = materialize(
        lines.groupBy(*_LINE_HASHES).agg(
            *named(place="min(place)", n="count(*)", halves="any_value(halves)")
        )
    )
    first_occurrences = distinct_lines.filter("n > 1").selectExpr(
        *_LINE_HASHES, "place AS first"
    )
    dupes = (
        lines.join(first_occurrences, _LINE_HASHES)
        .filter("place != first")
        .select("place")
    )
    if max_edits:
        half_hashes = distinct_lines.selectExpr("place.*", "explode(halves) AS half")
        candidates = _lookup_lines(
            (
                _keep_duplicate_keys(half_hashes, "half")
                if max_edits == 1
                else half_hashes
            ),
            texts,
        )
        # Narrowing only works for a single gap, since multiple gaps can be spread anywhere in the line.
        blocks = (
            _narrow_blocks(_initial_blocks(candidates))
            if max_edits == 1
            else _initial_blocks(candidates)
        )
        dupes = dupes.union(
            _find_near_duplicate_lines(
                candidates, _variant_hashes(blocks, max_edits), max_edits
            )
        )
    return (
        dupes.select("place.*")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(*named(numbers="sort_array(collect_set(line_no))"))
    )


def _prefix_suffix_hashes(line: str) -> str:
    """Return SQL for the prefix and suffix hashes of a line's variants. A single gap cannot affect both.

    Their lengths are rounded down so that variants with and without a deletion usually share a prefix and suffix.
    """
    lengths = f"transform(array(length({line}), length({line}) - 1), n -> int(if(n < 16, n DIV 2, n DIV 16 * 8)))"
    hashes = f"array(xxhash64(0, left({line}, n)), xxhash64(1, right({line}, n)))"
    return f"flatten(transform(array_distinct({lengths}), n -> {hashes}))"


def _keep_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    return df.join(
        materialize(df.groupBy(key).count().filter("count > 1").select(key)), key
    )


def _lookup_lines(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the line at each distinct position and return ``place, line`` rows."""
    line_numbers = materialize(
        positions.groupBy(*IDENTITY_COLUMNS).agg(*named(numbers="collect_set(line_no)"))
    )
    expr = let(
        "lines",
        r"split(text, '\n')",
        "transform(numbers, n -> (n AS line_no, lines[n] AS line))",
    )
    lines = texts.join(hint_shuffle_hash(line_numbers), IDENTITY_COLUMNS).selectExpr(
        *IDENTITY_COLUMNS, f"inline({expr})"
    )
    return materialize(lines.selectExpr(_LINE_POSITION, "line").distinct())


def _initial_blocks(lines: DataFrame) -> DataFrame:
    """Initialize each line as one ``block``. ``outside`` hashes the characters ``before`` and ``after`` the block."""
    return lines.selectExpr(
        "place", _DELETED, "0 AS before", "0 AS after", "0L AS outside", "line AS block"
    )


def _narrow_blocks(blocks: DataFrame) -> DataFrame:
    """Recursively split blocks to at most ``LONGEST_BLOCK``, pruning sub-blocks whose ``outside`` hash is unique."""
    # n is the block length in the variant. Sub-blocks with the same outside hash have the same size, so the size
    # filters below never separate them.
    width_expr = f"greatest(int(sqrt(n)), int(n DIV {MOST_PARTS})) + 1 AS width"
    sub_blocks = materialize(
        blocks.selectExpr("*", "length(block) - deleted AS n", width_expr)
        .selectExpr("*", "explode(sequence(0, n, width)) AS head")
        .selectExpr("*", "least(width, n - head) AS size")
        .selectExpr(
            "place",
            "deleted",
            "size",
            "before + head AS before",
            "after + n - head - size AS after",
            "xxhash64(outside, n, head, left(block, head), substring(block, head + size + deleted + 1)) AS outside",
            "substring(block, head + 1, size + deleted) AS block",
        )
    )
    short = sub_blocks.filter(f"size <= {LONGEST_BLOCK}")
    long = sub_blocks.filter(f"size > {LONGEST_BLOCK}")
    matched = _keep_duplicate_keys(short.drop("size"), "outside")
    return (
        matched
        if long.isEmpty()
        else matched.union(
            _narrow_blocks(_keep_duplicate_keys(long.drop("size"), "outside"))
        )
    )


def _variant_hashes(blocks: DataFrame, n_gaps: int) -> DataFrame:
    """Hash every placement of ``n_gaps`` gaps in a block. The text before each gap is hashed into ``outside``."""
    for gap_index in range(n_gaps):
        if gap_index:
            blocks = blocks.selectExpr("*", _DELETED).filter("deleted <= length(block)")
        blocks = blocks.selectExpr(
            "*", "explode(sequence(0, length(block) - deleted)) AS gap"
        ).selectExpr(
            "* EXCEPT (outside, block, gap, deleted)",
            "xxhash64(outside, gap, left(block, gap)) AS outside",
            "substring(block, gap + deleted + 1) AS block",
        )
    return materialize(
        blocks.selectExpr(
            "place", "before", "after", "xxhash64(outside, block) AS variant"
        )
    )


def _find_near_duplicate_lines(
    lines: DataFrame, variants: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each line that shares a variant with an earlier line, verified by edit distance."""
    variant_groups = variants.groupBy("variant").agg(
        *named(earliest="min(place)", n="count(*)")
    )
    candidates = variants.join(
        materialize(variant_groups.filter("n > 1")), "variant"
    ).filter("place != earliest")
    # Spark's levenshtein takes quadratic time even with a threshold, so run it on the blocks rather than full lines.
    return (
        candidates.dropDuplicates(["place", "earliest"])
        .join(lines, "place")
        .join(lines.toDF("earliest", "other"), "earliest")
        .filter(
            "left(line, before) = left(other, before) AND right(line, after) = right(other, after)"
        )
        .filter(
            f"levenshtein({_block_text('line')}, {_block_text('other')}, {max_edits}) > 0"
        )
        .select("place")
    )


def _block_text(line: str) -> str:
    return f"substring({line}, before + 1, length({line}) - before - after)"


def _remove_lines(text: str, numbers: str) -> str:
    deduped = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n]), '\n')"
    kept_text = (
        f"if(size(removed) = 0, given, {let('lines', r"split(given, '\n')", deduped)})"
    )
    fields = f"({kept_text} AS kept_text, removed AS removed_lines)"
    return let("given", text, let("removed", f"coalesce({numbers}, array())", fields))
