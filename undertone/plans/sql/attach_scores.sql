SELECT topic, partition_id, msg_offset, key_text, raw_text, neg, neu, pos, compound FROM $scored_messages
