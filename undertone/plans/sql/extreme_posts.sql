SELECT topic, post_day, polarity, (row_number() OVER strength)::INTEGER AS place,
       partition_id, msg_offset, compound, raw_text
FROM $posts
WINDOW strength AS (
    PARTITION BY topic, post_day, polarity ORDER BY abs(compound) DESC, msg_time, partition_id, msg_offset
)
QUALIFY place <= 5
