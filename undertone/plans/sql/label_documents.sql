WITH texts AS (SELECT doc_id, text AS raw_text FROM documents), cleaned AS (FROM $cleaned_texts)
SELECT doc_id, cleaned_text, compound, polarity FROM cleaned LEFT JOIN $text_scores USING (cleaned_text)
