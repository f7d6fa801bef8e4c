SELECT topic, post_day, count(*) AS n_ratings, count(*) FILTER (rating = polarity) AS n_agree,
       n_agree / n_ratings AS agreement
FROM $posts JOIN ratings USING (topic, partition_id, msg_offset)
WHERE rating IN ('Positive', 'Negative')
  AND make_timestamp(epoch_us(rated_at)) BETWEEN msg_time AND msg_time + INTERVAL 24 HOUR
GROUP BY topic, post_day
