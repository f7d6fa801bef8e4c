WITH judged AS (SELECT compound, verdict FROM $posts JOIN $verdicts USING (topic, partition_id, msg_offset))
SELECT cut::DECIMAL(5, 4) AS threshold,
       count(*) FILTER (compound >= cut AND verdict = 'Positive') AS true_positive,
       count(*) FILTER (compound < cut AND verdict = 'Negative') AS true_negative,
       count(*) FILTER (compound >= cut AND verdict = 'Negative') AS false_positive,
       count(*) FILTER (compound < cut AND verdict = 'Positive') AS false_negative,
       (true_positive + true_negative) / count(*) AS accuracy
FROM judged, (SELECT DISTINCT compound AS cut FROM judged)
GROUP BY cut
