WITH tallies AS (
    SELECT file_id, csv_text, count(*) FILTER (is_good) AS n_good, count(*) FILTER (NOT is_good) AS n_bad,
           max(stamped_at) FILTER (is_good) AS last_stamp
    FROM archive_files LEFT JOIN $old_records USING (file_id)
    GROUP BY ALL
)
SELECT file_id,
       CASE WHEN csv_text IS NULL THEN 'unreadable'
            WHEN csv_text = '' THEN 'empty'
            WHEN split_part(csv_text, chr(10), 1) != 'CleanedTweets,Tweets,Time,PolarityScore' THEN 'wrong_header'
            WHEN n_bad > 0 THEN 'damaged'
            WHEN n_good = 0 THEN 'no_records'
            ELSE 'ok' END AS status,
       n_good, n_bad, last_stamp
FROM tallies
