SELECT topic, partition_id, msg_offset, neg, neu, pos, compound FROM $scored_messages
