WITH phrases AS (
    SELECT polarity, n_words, unnest(list_distinct(list_transform(
        range(1, len(words) - n_words + 2), lambda i: array_to_string(words[i:i + n_words - 1], ' ')))) AS phrase
    FROM $archived_posts, (VALUES (2), (3)) lengths (n_words)
    WHERE polarity IN ('Positive', 'Negative')
)
SELECT polarity, n_words,
       (row_number() OVER (PARTITION BY polarity, n_words ORDER BY count(*) DESC, phrase))::INTEGER AS place,
       phrase, count(*) AS n_posts
FROM phrases
GROUP BY polarity, n_words, phrase
QUALIFY place <= 100
