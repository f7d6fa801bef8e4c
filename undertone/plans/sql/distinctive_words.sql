WITH usable AS (
    FROM $archived_posts WHERE cleaned_text IS NOT NULL AND polarity IN ('Positive', 'Negative')
), totals AS (
    SELECT count(*) FILTER (polarity = 'Positive') AS p, count(*) FILTER (polarity = 'Negative') AS n FROM usable
)
SELECT word, count(*) FILTER (polarity = 'Positive') AS n_positive,
       count(*) FILTER (polarity = 'Negative') AS n_negative,
       ln(((n_positive + 1) / (p + 2)) / ((n_negative + 1) / (n + 2))) AS log_ratio
FROM (SELECT polarity, unnest(list_distinct(words)) AS word FROM usable), totals
GROUP BY word, p, n
HAVING count(*) >= 5
