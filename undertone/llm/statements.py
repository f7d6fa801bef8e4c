"""Reference DuckDB SQL for the corpus jobs. Tests run it on the same tables and compare it with the job output."""

from undertone.llm.quality_rules import STOP_WORDS

RULE_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS given,
           regexp_extract_all(given, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(given, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
numbered AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
triples AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM numbered WINDOW w AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (SELECT row_no, place FROM triples QUALIFY count(triple) OVER (PARTITION BY row_no, triple) > 1),
covered AS (SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY row_no),
stop_words AS (SELECT unnest({STOP_WORDS}) AS word),
stops AS (
    SELECT row_no, count(*) AS n FROM numbered
    WHERE word IN (SELECT word FROM stop_words UNION SELECT upper(word[1]) || word[2:] FROM stop_words)
    GROUP BY row_no
),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(given, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(given, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           concat_ws(',',
               if(n_words < 50, 'length', NULL),
               if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
               if(word_chars < 3 * n_words OR word_chars > 10 * n_words, 'word_length', NULL),
               if(10 * n_symbols > n_words, 'symbols', NULL),
               if(100 * coalesce(stops.n, 0) < 3 * n_words, 'stop_words', NULL),
               if(10 * len([w FOR w IN words IF regexp_matches(w, '\pL')]) < 8 * n_words, 'letters', NULL),
               if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
               if(10 * len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•‣◦▪]')]) > 9 * len(lines),
                  'bullet_lines', NULL),
               if(10 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\s\v]*$')]) > 3 * len(lines),
                  'ellipsis_lines', NULL)
           ) AS failed_rules
    FROM parts LEFT JOIN covered USING (row_no) LEFT JOIN stops USING (row_no)
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS kept, failed_rules FROM counts
"""
