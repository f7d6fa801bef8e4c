WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, stamped_at) AS slot,
           count(*) FILTER (polarity = 'Positive') AS positive, count(*) FILTER (polarity = 'Negative') AS negative
    FROM $archived_posts
    WHERE stamped_at IS NOT NULL AND polarity IN ('Positive', 'Negative')
    GROUP BY slot
), calendar AS (
    SELECT midnight + to_minutes(5 * step) AS window_start
    FROM (SELECT DISTINCT slot::DATE::TIMESTAMP AS midnight FROM counts), range(288) steps (step)
)
SELECT window_start, coalesce(positive, 0) AS n_positive, coalesce(negative, 0) AS n_negative,
       sum(positive - negative) OVER last_hour / sum(positive + negative) OVER last_hour AS trailing_net,
       coalesce(sum(positive - negative) OVER (ORDER BY window_start), 0)::BIGINT AS running_balance
FROM calendar LEFT JOIN counts ON slot = window_start
WINDOW last_hour AS (ORDER BY window_start RANGE INTERVAL 55 MINUTE PRECEDING)
