SELECT topic, post_day, polarity, count(*) AS n_posts, count(*) FILTER (starts_with(raw_text, 'RT @')) AS n_reposts,
       count(DISTINCT cleaned_text) AS n_texts, max(copies) AS top_text_posts
FROM (SELECT *, count(*) OVER (PARTITION BY topic, post_day, cleaned_text) AS copies FROM $posts)
GROUP BY ALL
