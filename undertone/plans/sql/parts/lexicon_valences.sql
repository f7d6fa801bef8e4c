-- The lexicon with one row per word.
SELECT word AS lemma, arg_max(valence, line_no) AS base FROM lexicon GROUP BY word
