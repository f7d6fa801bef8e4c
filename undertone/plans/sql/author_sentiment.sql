WITH ordered AS (
    SELECT *, row_number() OVER timeline AS place, lag(polarity) OVER timeline AS previous
    FROM $posts
    WHERE author IS NOT NULL
    WINDOW timeline AS (PARTITION BY author ORDER BY msg_time, topic, partition_id, msg_offset)
)
SELECT author, count(*) AS n_posts, count(*) FILTER (is_negative) AS n_negative, avg(compound) AS mean_compound,
       count(*) FILTER (polarity != previous) AS n_flips, max(msg_time) AS last_time,
       arg_max(polarity, place) AS last_polarity
FROM ordered
GROUP BY author
