SELECT file_id, cleaned_text, raw_text, stamped_at, polarity FROM $old_records WHERE is_good
