WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, cleaned_text, raw_text, stamped_at, polarity) AS occurrence
    FROM $archived_posts
    WHERE stamped_at IS NOT NULL
)
SELECT time_bucket(INTERVAL 5 MINUTE, stamped_at) AS window_start, polarity, count(*) AS n_stored,
       count(DISTINCT (cleaned_text, raw_text, stamped_at, occurrence)) AS n_without_replays
FROM numbered
GROUP BY ALL
