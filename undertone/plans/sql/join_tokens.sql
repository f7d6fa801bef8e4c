SELECT topic, partition_id, msg_offset, cleaned_text, len(words)::INTEGER AS n_words FROM $cleaned_messages
