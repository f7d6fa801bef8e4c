SELECT hashtag, post_day, count(*) AS n_posts, count(*) FILTER (is_negative) AS n_negative,
       avg(compound) AS mean_compound
FROM (SELECT *, unnest(hashtags) AS hashtag FROM $posts)
GROUP BY ALL
