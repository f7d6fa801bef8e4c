WITH last_edits AS (
    FROM lexicon_edits QUALIFY row_number() OVER (PARTITION BY word ORDER BY edited_at DESC, edit_id DESC) = 1
), merged AS (
    SELECT line_no, word, valence FROM lexicon WHERE word NOT IN (SELECT word FROM last_edits)
    UNION ALL
    SELECT 0, word, valence FROM last_edits WHERE valence IS NOT NULL
)
SELECT topic, partition_id, msg_offset, earlier.compound AS old_compound, later.compound AS new_compound,
       earlier.polarity AS old_polarity, later.polarity AS new_polarity
FROM $label_posts earlier
JOIN (WITH lexicon AS (FROM merged) FROM $label_posts) later USING (topic, partition_id, msg_offset)
WHERE earlier.compound != later.compound
