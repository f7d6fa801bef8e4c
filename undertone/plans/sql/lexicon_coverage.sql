SELECT topic, post_day, count(*) AS n_posts,
       count(*) FILTER (cleaned_text = '') AS n_empty,
       count(*) FILTER (cleaned_text != '' AND n_rated = 0) AS n_unrated,
       count(*) FILTER (n_rated > 0 AND compound = 0) AS n_balanced,
       count(*) FILTER (compound > 0) AS n_above,
       count(*) FILTER (compound < 0) AS n_below,
       (n_empty + n_unrated + n_balanced) / nullif(count(*) FILTER (NOT is_negative), 0) AS default_share
FROM $posts
GROUP BY topic, post_day
