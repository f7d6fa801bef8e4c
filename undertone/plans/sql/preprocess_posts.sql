SELECT topic, partition_id, msg_offset, cleaned_text, raw_text, msg_time AS stamped_at FROM $cleaned_messages
