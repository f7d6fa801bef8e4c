WITH cleaned AS (FROM $cleaned_messages)
SELECT word, lemma, count(*) AS n FROM cleaned JOIN $lemma_tokens USING (cleaned_text) GROUP BY word, lemma
