-- The rows of "texts", with their plain words less the stop words.
SELECT * EXCLUDE (unwanted, folded, without_mentions, without_urls, letters, long_words, plain_text),
       list_filter(string_split(plain_text, ' '), lambda w: w != '' AND NOT list_contains(unwanted, w)) AS words,
       array_to_string(words, ' ') AS cleaned_text
FROM $cleaning_steps, (SELECT coalesce(list(lower(word)), []) AS unwanted FROM stop_words)
