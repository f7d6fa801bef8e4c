SELECT strftime(stamped_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS key_text, raw_text AS value_text
FROM $archived_posts
WHERE raw_text IS NOT NULL
