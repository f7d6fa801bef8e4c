WITH dated AS (
    SELECT *, stamped_at::DATE AS post_day FROM $archived_posts WHERE stamped_at IS NOT NULL
), counts AS (
    SELECT post_day, word, count(*) AS n_posts, count(*) FILTER (polarity = 'Negative') / count(*) AS negative_share
    FROM (SELECT post_day, polarity, unnest(list_distinct(words)) AS word FROM dated)
    GROUP BY post_day, word
), rising AS (
    SELECT today.*, coalesce(eve.n_posts, 0) AS n_before, (today.n_posts + 1) / (n_before + 1) AS growth
    FROM counts today LEFT JOIN counts eve ON eve.word = today.word AND eve.post_day = today.post_day - 1
    WHERE today.n_posts >= 3 AND today.post_day - 1 IN (SELECT post_day FROM dated)
)
SELECT post_day, (row_number() OVER (PARTITION BY post_day ORDER BY growth DESC, word))::INTEGER AS place,
       word, n_posts, n_before, growth, negative_share
FROM rising
QUALIFY place <= 20
