SELECT window_start, window_end, polarity, sum(n)::BIGINT AS n FROM $polarity_window_counts GROUP BY ALL
