WITH cleaned AS (SELECT cleaned_text, compound AS usual FROM $posts), variants AS (
    SELECT 'no_lemmas' AS variant, * FROM (WITH nouns AS (FROM nouns LIMIT 0) FROM $text_scores)
    UNION ALL SELECT 'no_boosters', * FROM (WITH boosters AS (FROM boosters LIMIT 0) FROM $text_scores)
    UNION ALL SELECT 'no_negators', * FROM (WITH negators AS (FROM negators LIMIT 0) FROM $text_scores)
    UNION ALL SELECT 'no_idioms', * FROM (WITH idioms AS (FROM idioms LIMIT 0) FROM $text_scores)
)
SELECT variant, count(*) AS n_posts, count(*) FILTER (compound != usual) AS n_score_changed,
       count(*) FILTER (usual >= 0 AND compound < 0) AS n_to_negative,
       count(*) FILTER (usual < 0 AND compound >= 0) AS n_to_positive
FROM cleaned JOIN variants USING (cleaned_text)
GROUP BY variant
