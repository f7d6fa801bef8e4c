SELECT time_bucket(INTERVAL 5 MINUTE, msg_time) AS window_start, polarity,
       count(*) FILTER (micros <= 600000000) AS n_on_time, count(*) FILTER (micros > 600000000) AS n_late
FROM $scored_messages JOIN $lateness USING (topic, partition_id, msg_offset)
GROUP BY ALL
