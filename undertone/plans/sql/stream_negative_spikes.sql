WITH counts AS (
    SELECT topic, window_start, n AS n_negative FROM $polarity_window_counts WHERE polarity = 'Negative'
)
SELECT *, coalesce(sum(n_negative) OVER hour_before, 0) / 12 AS baseline
FROM counts
WINDOW hour_before AS (
    PARTITION BY topic ORDER BY window_start RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 5 MINUTE PRECEDING
)
QUALIFY n_negative >= 3 AND n_negative > 3 * baseline
