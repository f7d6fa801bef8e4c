SELECT topic,
       count(*) FILTER (NOT is_negative AND verdict = polarity) AS true_positive,
       count(*) FILTER (is_negative AND verdict = polarity) AS true_negative,
       count(*) FILTER (NOT is_negative AND verdict != polarity) AS false_positive,
       count(*) FILTER (is_negative AND verdict != polarity) AS false_negative,
       (true_positive + true_negative) / count(*) AS accuracy,
       true_negative / nullif(count(*) FILTER (is_negative), 0) AS negative_precision,
       true_negative / nullif(count(*) FILTER (verdict = 'Negative'), 0) AS negative_recall
FROM $posts JOIN $verdicts USING (topic, partition_id, msg_offset)
GROUP BY topic
