WITH cleaned AS (FROM $cleaned_messages)
SELECT topic, partition_id, msg_offset, word_no, lemma, valence
FROM cleaned JOIN $token_valences USING (cleaned_text)
WHERE valence IS NOT NULL
