WITH totals AS (
    SELECT topic, msg_time::DATE AS post_day, lemma, count(*) AS n_tokens,
           count(DISTINCT (partition_id, msg_offset)) AS n_posts, sum(valence) AS total_valence
    FROM $word_valences JOIN $message_texts USING (topic, partition_id, msg_offset)
    GROUP BY ALL
)
SELECT topic, post_day, (row_number() OVER strength)::INTEGER AS place, lemma, n_tokens, n_posts, total_valence
FROM totals
WINDOW strength AS (PARTITION BY topic, post_day ORDER BY round(abs(total_valence), 6) DESC, lemma)
QUALIFY place <= 20
