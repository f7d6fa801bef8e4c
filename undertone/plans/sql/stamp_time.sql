SELECT topic, partition_id, msg_offset, raw_text, msg_time AS stamped_at FROM $message_texts
