-- The rows of "texts", with their raw_text after each cleaning step.
SELECT *,
       lower(regexp_replace(
           strip_accents(regexp_replace(raw_text, '[^\x00-\x7f\x{037E}\x{1FEF}\x{212A}]', '\0 ', 'g')),
           '[^\x00-\x7f]', '', 'g')) AS folded,
       regexp_replace(folded, '@\w+', ' ', 'g') AS without_mentions,
       regexp_replace(without_mentions, 'https?://[^ \t-\r]+', ' ', 'g') AS without_urls,
       regexp_replace(without_urls, '[^a-z]', ' ', 'g') AS letters,
       regexp_replace(letters, '\b[a-z]{1,2}\b', ' ', 'g') AS long_words,
       trim(regexp_replace(long_words, ' +', ' ', 'g')) AS plain_text
FROM texts
