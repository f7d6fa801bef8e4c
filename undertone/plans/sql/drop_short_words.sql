WITH texts AS (FROM $message_texts)
SELECT topic, partition_id, msg_offset, long_words AS text FROM $cleaning_steps
