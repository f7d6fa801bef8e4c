SELECT topic, partition_id, msg_offset, key_text, raw_text FROM $message_texts
