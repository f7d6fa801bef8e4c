-- One row for each token of each distinct cleaned_text of "cleaned", with its lemma.
WITH pieces AS (
    SELECT cleaned_text, flatten(list_transform(
        list_filter(string_split(cleaned_text, ' '), lambda w: w != ''),
        lambda w: if(w IN ('gimme', 'gonna', 'gotta', 'lemme', 'wanna'), [w[:3], w[4:]], [w]))) AS words
    FROM (SELECT DISTINCT cleaned_text FROM cleaned)
), tokens AS (
    SELECT cleaned_text, (generate_subscripts(words, 1) - 1)::INTEGER AS word_no, unnest(words) AS word FROM pieces
), vocabulary AS (
    SELECT DISTINCT word FROM tokens
), swaps (preference, plural, singular) AS (
    VALUES (2, 's', ''), (3, 'ses', 's'), (4, 'ves', 'f'), (5, 'xes', 'x'), (6, 'zes', 'z'),
           (7, 'ches', 'ch'), (8, 'shes', 'sh'), (9, 'men', 'man'), (10, 'ies', 'y')
), candidates AS (
    SELECT word, word AS lemma, 0 AS preference FROM vocabulary
    UNION ALL
    SELECT form, lemma, 1 FROM irregulars
    UNION ALL
    SELECT word, left(word, -length(plural)) || singular, preference
    FROM vocabulary JOIN swaps ON ends_with(word, plural)
    WHERE word NOT IN (SELECT form FROM irregulars)
), best AS (
    SELECT word, first(lemma ORDER BY length(lemma), preference, lemma) AS lemma
    FROM candidates
    WHERE lemma IN (SELECT word FROM nouns)
    GROUP BY word
)
SELECT cleaned_text, word_no, word, coalesce(lemma, word) AS lemma FROM tokens LEFT JOIN best USING (word)
