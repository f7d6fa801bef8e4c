SELECT batch_day, polarity, (sum(count(*)) OVER (PARTITION BY polarity, slot ORDER BY batch_day))::BIGINT AS n
FROM (SELECT *, written_at::DATE AS batch_day, time_bucket(INTERVAL 5 MINUTE, stamped_at) AS slot FROM $old_records)
WHERE is_good
GROUP BY batch_day, polarity, slot
