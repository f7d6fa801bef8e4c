SELECT topic, partition_id, msg_offset, plain_text AS text FROM $clean_text
