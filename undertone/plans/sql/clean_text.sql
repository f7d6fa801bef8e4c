WITH texts AS (FROM $message_texts)
SELECT topic, partition_id, msg_offset, plain_text FROM $cleaning_steps
