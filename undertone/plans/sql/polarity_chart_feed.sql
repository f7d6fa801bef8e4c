SELECT polarity, n FROM $stream_end_to_end_counts
