-- The scores and label of each distinct cleaned_text of "cleaned".
WITH sums AS (
    SELECT cleaned_text, count(valence) AS n_rated,
           coalesce(sum(valence), 0) AS total,
           coalesce(sum(1 - valence) FILTER (valence < 0), 0) AS negative,
           count(word_no) FILTER (coalesce(valence, 0) = 0) AS neutral,
           coalesce(sum(valence + 1) FILTER (valence > 0), 0) AS positive,
           nullif(negative + neutral + positive, 0) AS whole
    FROM (SELECT DISTINCT cleaned_text FROM cleaned WHERE cleaned_text IS NOT NULL)
    LEFT JOIN $token_valences USING (cleaned_text)
    GROUP BY cleaned_text
)
SELECT cleaned_text, n_rated,
       coalesce(negative / whole, 0) AS neg, coalesce(neutral / whole, 0) AS neu, coalesce(positive / whole, 0) AS pos,
       round(total / sqrt(total * total + 15), 4) + 0.0 AS compound,
       if(compound >= 0, 'Positive', 'Negative') AS polarity
FROM sums
