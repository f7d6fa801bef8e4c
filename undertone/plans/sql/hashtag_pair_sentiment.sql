WITH uses AS (
    SELECT (topic, partition_id, msg_offset) AS post, is_negative, unnest(hashtags) AS tag FROM $posts
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS own FROM uses
)
SELECT a.tag AS first_tag, b.tag AS second_tag, count(*) AS n_posts, count(*) FILTER (a.is_negative) AS n_negative,
       count(*) * (SELECT count(DISTINCT post) FROM uses) / (a.own * b.own) AS lift
FROM counted a JOIN counted b ON a.post = b.post AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.own, b.own
HAVING count(*) >= 2
