-- The valence in context of each scored row of "rated_tokens" (text_key, word_no, lemma, base); null if unrated.
WITH acting AS (
    SELECT text_key, word_no, lemma, base, boost, {
        'lemma': lemma,
        'acts': base IS NULL,
        'adds': if(base IS NULL, coalesce(boost, 0), 0),
        'times': if(base IS NULL AND lemma IN (SELECT word FROM negators), -0.74, 1)::DOUBLE
    } AS effect
    FROM rated_tokens LEFT JOIN boosters ON boosters.word = lemma
    WHERE length(lemma) > 1
), placed AS (
    SELECT *, lag(effect, 1) OVER post AS back1, lag(effect, 2) OVER post AS back2, lag(effect, 3) OVER post AS back3,
           lead(lemma, 1) OVER post AS next1, lead(lemma, 2) OVER post AS next2
    FROM acting
    WINDOW post AS (PARTITION BY text_key ORDER BY word_no)
), steps AS (
    SELECT text_key, word_no, lemma, base, boost,
           coalesce((base + if(base < 0, -1, 1) * back1.adds) * back1.times, base) AS after1,
           coalesce((after1 + if(after1 < 0, -1, 1) * back2.adds * 0.95) * back2.times, after1) AS after2,
           coalesce((after2 + if(after2 < 0, -1, 1) * back3.adds * 0.9) * back3.times, after2) AS after3,
           if(back3.acts, coalesce(
               phrases[lemma || ' ' || next1 || ' ' || next2],
               phrases[lemma || ' ' || next1],
               phrases[back1.lemma || ' ' || lemma],
               phrases[back2.lemma || ' ' || back1.lemma || ' ' || lemma],
               phrases[back2.lemma || ' ' || back1.lemma],
               phrases[back3.lemma || ' ' || back2.lemma || ' ' || back1.lemma],
               phrases[back3.lemma || ' ' || back2.lemma]), NULL) AS idiom,
           if(back1.lemma = 'least' AND coalesce(back2.lemma, '') NOT IN ('at', 'very'), -0.74, 1) AS least_factor
    FROM placed, (SELECT map(list(phrase), list(valence)) AS phrases FROM idioms)
)
SELECT text_key, word_no, lemma,
       if(base IS NOT NULL AND boost IS NULL, coalesce(idiom, after3) * least_factor + 0.0, NULL) AS valence
FROM steps
