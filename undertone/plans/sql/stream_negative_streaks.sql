SELECT author, count(*) AS n_posts, min(msg_time) AS first_time, max(msg_time) AS last_time
FROM (SELECT *, max(msg_time) FILTER (NOT is_negative) OVER (PARTITION BY author) AS last_positive FROM $posts)
WHERE author IS NOT NULL AND (last_positive IS NULL OR msg_time > last_positive)
GROUP BY author
HAVING n_posts >= 3
