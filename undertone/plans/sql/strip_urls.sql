WITH texts AS (FROM $message_texts)
SELECT topic, partition_id, msg_offset, without_urls AS text FROM $cleaning_steps
