SELECT topic, window_start, window_start + INTERVAL 5 MINUTE AS window_end, polarity, count(*) AS n
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, msg_time) AS window_start FROM $scored_messages)
GROUP BY ALL
