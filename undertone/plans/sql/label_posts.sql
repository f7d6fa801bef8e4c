SELECT topic, partition_id, msg_offset, msg_time, raw_text, cleaned_text, compound, polarity FROM $scored_messages
