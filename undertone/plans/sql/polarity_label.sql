SELECT topic, partition_id, msg_offset, polarity FROM $scored_messages
