SELECT account, count(*) AS n_posts, count(*) FILTER (is_negative) AS n_negative, avg(compound) AS mean_compound,
       count(DISTINCT author) AS n_authors, count(DISTINCT author) FILTER (is_negative) AS n_critics
FROM (SELECT *, unnest(mentions) AS account FROM $posts)
GROUP BY ALL
