WITH cleaned AS (FROM $cleaned_messages)
SELECT topic, partition_id, msg_offset, word_no, word FROM cleaned JOIN $lemma_tokens USING (cleaned_text)
