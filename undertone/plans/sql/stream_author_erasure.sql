SELECT topic, partition_id, msg_offset, msg_time, raw_text, polarity,
       count(*) OVER (PARTITION BY polarity, time_bucket(INTERVAL 5 MINUTE, msg_time)) AS n_in_window
FROM $posts post
WHERE NOT EXISTS (
    FROM messages marker
    WHERE marker.msg_value IS NULL AND octet_length(marker.msg_key) > 0 AND marker.msg_key = post.msg_key
      AND marker.topic = post.topic AND marker.partition_id = post.partition_id AND marker.msg_offset > post.msg_offset
)
