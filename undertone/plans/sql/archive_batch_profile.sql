SELECT stamped_at, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
       (epoch_us(stamped_at) - epoch_us(lag(stamped_at) OVER (ORDER BY stamped_at))) / 1e6 AS gap_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY time_bucket(INTERVAL 5 MINUTE, stamped_at)) AS window_share
FROM $archived_posts
WHERE stamped_at IS NOT NULL
GROUP BY stamped_at
