SELECT hour_start, polarity,
       (row_number() OVER (PARTITION BY hour_start, polarity ORDER BY count(*) DESC, hashtag))::INTEGER AS place,
       hashtag, count(*) AS n_posts
FROM (SELECT date_trunc('hour', msg_time) AS hour_start, polarity, unnest(hashtags) AS hashtag FROM $posts)
GROUP BY hour_start, polarity, hashtag
QUALIFY place <= 5
