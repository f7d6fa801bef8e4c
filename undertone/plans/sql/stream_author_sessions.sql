WITH paused AS (
    SELECT author, msg_time, is_negative, compound,
           msg_time > lag(msg_time) OVER (PARTITION BY author ORDER BY msg_time) + INTERVAL 30 MINUTE AS opens
    FROM $posts
    WHERE author IS NOT NULL
)
SELECT author, min(msg_time) AS first_time, max(msg_time) AS last_time,
       count(*) AS n_posts, count(*) FILTER (is_negative) AS n_negative, avg(compound) AS mean_compound
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author ORDER BY msg_time) AS burst FROM paused)
GROUP BY author, burst
