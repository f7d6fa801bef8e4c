SELECT topic, partition_id, msg_offset, (generate_subscripts(words, 1) - 1)::INTEGER AS word_no, unnest(words) AS word
FROM $cleaned_messages
