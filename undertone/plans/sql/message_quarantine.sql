SELECT topic, partition_id, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN encode(raw_text) != msg_value THEN 'bad_encoding'
            WHEN regexp_full_match(raw_text, '[ \t-\r]*') THEN 'blank'
            WHEN cleaned_text = '' THEN 'no_words' END AS reason,
       octet_length(msg_value) AS n_bytes
FROM $cleaned_messages
WHERE reason IS NOT NULL
