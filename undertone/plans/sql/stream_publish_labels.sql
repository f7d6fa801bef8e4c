SELECT topic || '.' || lower(polarity) AS out_topic, topic || ':' || partition_id || ':' || msg_offset AS key_text,
       raw_text AS value_text
FROM $posts
