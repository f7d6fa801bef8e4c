SELECT 'posts.replay' AS topic, hex(key_text) AS key_hex, hex(value_text) AS value_hex FROM $archive_to_messages
