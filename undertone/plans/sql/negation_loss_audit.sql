WITH harmless AS (FROM stop_words WHERE lower(word) NOT IN (SELECT word FROM negators))
SELECT topic, partition_id, msg_offset, usual.compound, kept.compound AS kept_compound,
       usual.polarity, kept.polarity AS kept_polarity
FROM $label_posts usual
JOIN (WITH stop_words AS (FROM harmless) FROM $label_posts) kept USING (topic, partition_id, msg_offset)
WHERE usual.polarity != kept.polarity
