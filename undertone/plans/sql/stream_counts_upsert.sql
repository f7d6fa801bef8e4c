SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, polarity, count(*) AS n
FROM (SELECT polarity, time_bucket(INTERVAL 5 MINUTE, stamped_at) AS window_start FROM $archived_posts)
WHERE window_start IS NOT NULL
GROUP BY ALL
