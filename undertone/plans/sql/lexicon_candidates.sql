WITH cleaned AS (FROM $posts), corpus AS (
    SELECT avg(compound) AS mean, if(min(compound) = max(compound), NULL, stddev_pop(compound)) AS spread FROM cleaned
)
SELECT lemma, count(*) AS n_posts, avg(compound) AS mean_compound,
       (mean_compound - mean) * sqrt(n_posts) / spread AS z_score
FROM cleaned JOIN (SELECT DISTINCT cleaned_text, lemma FROM $lemma_tokens) USING (cleaned_text), corpus
WHERE length(lemma) > 1
  AND lemma NOT IN (SELECT word FROM lexicon UNION SELECT word FROM boosters UNION SELECT word FROM negators)
GROUP BY lemma, mean, spread
HAVING n_posts >= 10
