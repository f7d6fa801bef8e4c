-- The valence in context of each scored token of each distinct cleaned_text of "cleaned".
WITH rated_tokens AS (
    SELECT cleaned_text AS text_key, word_no, lemma, base FROM $lemma_tokens LEFT JOIN $lexicon_valences USING (lemma)
)
SELECT text_key AS cleaned_text, word_no, lemma, valence FROM $context_valences
