-- Each message with its texts, scores and label.
WITH cleaned AS (FROM $cleaned_messages)
FROM cleaned LEFT JOIN $text_scores USING (cleaned_text)
