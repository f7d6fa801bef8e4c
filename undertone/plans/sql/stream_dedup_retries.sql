SELECT topic, key_text, raw_text, msg_time, polarity
FROM $scored_messages
QUALIFY row_number() OVER (PARTITION BY topic, msg_key, msg_value, msg_time) = 1
