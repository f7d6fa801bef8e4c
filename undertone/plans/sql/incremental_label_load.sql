SELECT topic, partition_id, count(*) AS n_rows,
       count(*) FILTER (polarity = 'Positive') AS n_positive, count(*) FILTER (polarity = 'Negative') AS n_negative,
       count(*) FILTER (msg_value IS NULL) AS n_unlabelled, max(msg_offset) AS last_offset
FROM $scored_messages
GROUP BY ALL
