FROM $stream_end_to_end_counts
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT make_timestamp(epoch_us(max(msg_time))) FROM messages)
