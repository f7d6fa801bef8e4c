SELECT topic, allowance_seconds, count(*) AS n_messages,
       count(*) FILTER (micros > allowance_seconds::BIGINT * 1000000) AS n_late, n_late / n_messages AS late_share
FROM $lateness, (SELECT unnest([5, 60, 300, 600, 3600, 86400]) AS allowance_seconds)
GROUP BY topic, allowance_seconds
