-- Each message with its key and value decoded, and its time in UTC.
-- Ill-formed bytes are cut, in hex, into characters and the longest prefixes of characters.
WITH fields AS (
    SELECT topic, partition_id, msg_offset, msg_key, msg_value, make_timestamp(epoch_us(msg_time)) AS msg_time,
           list_transform([msg_key, msg_value], lambda bytes: coalesce(
               try(decode(bytes)),
               array_to_string(list_transform(
                   regexp_extract_all(hex(bytes),
                       '(?:C[2-9A-F]|D.)[89AB].'
                       || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                       || '|(?:F0[9AB].|F48.|F[123][89AB].)(?:[89AB].){0,2}'
                       || '|..'),
                   lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''))) AS decoded
    FROM messages
)
SELECT * EXCLUDE (decoded), decoded[1] AS key_text, decoded[2] AS raw_text FROM fields
