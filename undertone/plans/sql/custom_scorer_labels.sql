WITH cleaned AS (FROM $cleaned_messages), votes AS (
    SELECT topic, partition_id, msg_offset, sum(sign(base)) AS lead
    FROM (SELECT topic, partition_id, msg_offset, unnest(words) AS lemma FROM cleaned)
    JOIN $lexicon_valences USING (lemma)
    GROUP BY ALL
)
SELECT topic, partition_id, msg_offset, cleaned_text,
       CASE WHEN lead < 0 THEN 'Negative' WHEN cleaned_text IS NOT NULL THEN 'Positive' END AS polarity
FROM cleaned LEFT JOIN votes USING (topic, partition_id, msg_offset)
