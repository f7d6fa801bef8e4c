SELECT stamped_at::DATE AS post_day, file_id, cleaned_text, raw_text, stamped_at, polarity
FROM $archived_posts
WHERE file_id NOT IN (SELECT file_id FROM $archive_replayed_files)
