WITH contents AS (
    SELECT file_id, list_sort(list((cleaned_text, raw_text, stamped_at, polarity))) AS content
    FROM scored_posts
    GROUP BY file_id
)
SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id, len(content) AS n_rows
FROM contents
QUALIFY original_file_id < file_id
