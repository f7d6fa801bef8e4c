-- Each message, decoded and cleaned.
WITH texts AS (FROM $message_texts)
FROM $cleaned_texts
