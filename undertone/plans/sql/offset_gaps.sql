SELECT topic, partition_id, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS n_missing, lag(msg_time) OVER log AS time_before, msg_time AS time_after
FROM $message_texts
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
