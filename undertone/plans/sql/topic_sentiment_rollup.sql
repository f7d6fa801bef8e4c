SELECT ['topic_day', 'topic', 'day', 'all'][grouping(topic, post_day) + 1] AS grain, topic, post_day,
       count(*) AS n_posts, count(*) FILTER (is_negative) AS n_negative,
       avg(if(is_negative, -1, 1)) AS net_sentiment, avg(compound) AS mean_compound
FROM $posts
GROUP BY CUBE (topic, post_day)
HAVING n_posts > 0
