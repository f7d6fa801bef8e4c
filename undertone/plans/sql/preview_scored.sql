SELECT * EXCLUDE (compound) FROM $label_posts ORDER BY msg_time, topic, partition_id, msg_offset LIMIT 5
