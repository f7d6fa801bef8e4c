WITH cleaned AS (FROM $cleaned_messages WHERE msg_value IS NOT NULL), features AS (FROM $lemma_tokens), judged AS (
    SELECT cleaned_text, verdict FROM cleaned JOIN $verdicts USING (topic, partition_id, msg_offset)
), counts AS (
    SELECT lemma, count(*) FILTER (verdict = 'Positive') AS p, count(*) FILTER (verdict = 'Negative') AS n
    FROM judged JOIN features USING (cleaned_text)
    GROUP BY lemma
), weights AS (
    SELECT lemma, ln((p + 1) / (sum(p) OVER () + count(*) OVER ()))
                - ln((n + 1) / (sum(n) OVER () + count(*) OVER ())) AS weight
    FROM counts
), evidence AS (
    SELECT cleaned_text, sum(weight) AS total FROM features JOIN weights USING (lemma) GROUP BY cleaned_text
), priors AS (
    SELECT ln((count(*) FILTER (verdict = 'Positive') + 1) / (count(*) FILTER (verdict = 'Negative') + 1)) AS odds
    FROM judged
)
SELECT topic, partition_id, msg_offset, odds + coalesce(total, 0) AS log_odds,
       if(log_odds >= 0, 'Positive', 'Negative') AS polarity
FROM cleaned LEFT JOIN evidence USING (cleaned_text), priors
