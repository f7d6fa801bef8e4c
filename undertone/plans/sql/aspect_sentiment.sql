WITH cleaned AS (FROM $cleaned_messages), aspects AS (
    SELECT cleaned_text, word_no AS place, lemma AS aspect
    FROM $lemma_tokens
    WHERE length(lemma) > 1 AND lemma IN (SELECT word FROM nouns) AND lemma NOT IN (SELECT word FROM lexicon)
), credited AS (
    FROM (SELECT *, unnest(range(word_no - 3, word_no + 4)) AS place FROM $token_valences WHERE valence IS NOT NULL)
    JOIN aspects USING (cleaned_text, place)
    QUALIFY row_number() OVER (PARTITION BY cleaned_text, word_no ORDER BY abs(place - word_no), place DESC) = 1
)
SELECT topic, aspect, count(*) AS n_opinions, count(*) FILTER (valence < 0) AS n_negative, avg(valence) AS mean_valence
FROM cleaned JOIN credited USING (cleaned_text)
GROUP BY ALL
