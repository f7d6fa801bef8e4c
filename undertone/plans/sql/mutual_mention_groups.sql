WITH RECURSIVE authored AS (
    SELECT author, is_negative, mentions FROM $posts
), links AS (
    SELECT DISTINCT author, unnest(mentions) AS other FROM authored
), mutual AS (
    SELECT author, other FROM links WHERE author != other INTERSECT SELECT other, author FROM links
), reached (author, group_id) USING KEY (author) AS (
    SELECT DISTINCT author, author FROM mutual
    UNION ALL
    SELECT other, min(reached.group_id)
    FROM reached JOIN mutual USING (author) JOIN recurring.reached known ON known.author = other
    WHERE reached.group_id < known.group_id
    GROUP BY other
), circles AS (
    SELECT group_id, count(DISTINCT author) AS n_members, count(*) AS group_posts,
           count(*) FILTER (is_negative) AS group_negative
    FROM reached JOIN authored USING (author)
    GROUP BY group_id
)
FROM reached JOIN circles USING (group_id)
