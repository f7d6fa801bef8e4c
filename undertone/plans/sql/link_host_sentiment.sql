WITH pieces AS (
    SELECT polarity,
           string_split(translate(raw_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '://') AS parts
    FROM scored_posts
    WHERE polarity IN ('Positive', 'Negative')
), hosts AS (
    SELECT polarity, unnest(list_distinct(list_transform(parts[2:], lambda part, i: if(
        ends_with(parts[i], 'http') OR ends_with(parts[i], 'https'),
        regexp_replace(rtrim(regexp_extract(part, '^[a-z0-9.-]*'), '.'), '^www\.', ''), NULL)))) AS host
    FROM pieces
)
SELECT host, count(*) FILTER (polarity = 'Positive') AS n_positive,
       count(*) FILTER (polarity = 'Negative') AS n_negative, n_negative / count(*) AS negative_share
FROM hosts
WHERE host != ''
GROUP BY host
