-- How far each message lies behind the newest one at a lower offset of its partition.
SELECT topic, partition_id, msg_offset, greatest(epoch_us(max(msg_time) OVER log) - epoch_us(msg_time), 0) AS micros
FROM messages
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
