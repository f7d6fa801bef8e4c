WITH cleaned AS (SELECT file_id, cleaned_text, stamped_at, polarity AS old_polarity FROM $archived_posts)
SELECT cleaned.*, polarity, polarity IS DISTINCT FROM old_polarity AS changed
FROM cleaned LEFT JOIN $text_scores USING (cleaned_text)
