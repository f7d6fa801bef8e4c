WITH cleaned AS (FROM $cleaned_messages)
SELECT topic, partition_id, msg_offset,
       coalesce(string_agg(lemma, ' ' ORDER BY word_no), cleaned_text) AS lemma_text,
       if(cleaned_text IS NULL, NULL, count(*) FILTER (lemma != word))::INTEGER AS n_changed
FROM cleaned LEFT JOIN $lemma_tokens USING (cleaned_text)
GROUP BY topic, partition_id, msg_offset, cleaned_text
