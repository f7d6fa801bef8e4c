-- The messages that have a value, with their label, day, author and the names in their text.
SELECT *, msg_time::DATE AS post_day, polarity = 'Negative' AS is_negative,
       nullif(translate(key_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS author,
       nullif(lower(regexp_extract(raw_text, '^@(\w+)', 1)), '') AS addressee,
       list_distinct(list_transform(regexp_extract_all(raw_text, '#(\w+)', 1), lambda w: lower(w))) AS hashtags,
       list_distinct(list_transform(regexp_extract_all(raw_text, '@(\w+)', 1), lambda w: lower(w))) AS mentions
FROM $scored_messages
WHERE msg_value IS NOT NULL
