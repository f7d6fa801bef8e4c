WITH cleaned AS (FROM $cleaned_messages), rated_tokens AS (
    SELECT (topic, partition_id, msg_offset) AS text_key, word_no, lemma,
           if(edit_id IS NULL, base, edit.valence) AS base
    FROM cleaned JOIN $lemma_tokens USING (cleaned_text)
    LEFT JOIN $lexicon_valences USING (lemma)
    LEFT JOIN lexicon_edits edit ON edit.word = lemma AND epoch_us(edited_at) <= epoch_us(msg_time)
    QUALIFY row_number() OVER (PARTITION BY text_key, word_no ORDER BY edited_at DESC, edit_id DESC) = 1
), sums AS (
    SELECT topic, partition_id, msg_offset, if(cleaned_text IS NULL, NULL, coalesce(sum(valence), 0)) AS total
    FROM cleaned LEFT JOIN $context_valences ON text_key = (topic, partition_id, msg_offset)
    GROUP BY topic, partition_id, msg_offset, cleaned_text
)
SELECT topic, partition_id, msg_offset, round(total / sqrt(total * total + 15), 4) + 0.0 AS compound,
       CASE WHEN compound >= 0 THEN 'Positive' WHEN compound < 0 THEN 'Negative' END AS polarity
FROM sums
