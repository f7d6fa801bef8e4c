SELECT topic, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_posts, count(*) FILTER (is_negative) AS n_negative, avg(compound) AS mean_compound
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, msg_time) - to_minutes(5 * step) AS window_start
    FROM $posts, range(12) steps (step)
)
GROUP BY ALL
