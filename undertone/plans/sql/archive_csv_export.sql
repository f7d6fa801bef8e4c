SELECT cleaned_text, raw_text, stamped_at, polarity FROM $archived_posts
