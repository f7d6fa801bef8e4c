-- The archive with its times in UTC, and the words of each post.
SELECT * REPLACE (make_timestamp(epoch_us(stamped_at)) AS stamped_at),
       list_filter(string_split(cleaned_text, ' '), lambda w: w != '') AS words
FROM scored_posts
