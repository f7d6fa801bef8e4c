-- Every record of the old files that have the expected header.
WITH records AS (
    SELECT file_id, make_timestamp(epoch_us(written_at)) AS written_at, unnest(regexp_extract_all(
        csv_text[41:], '(?s)(?:"(?:[^"\\]|\\.)*(?:"|\\?\z)|[^"\n])+')) AS record
    FROM archive_files
    WHERE split_part(csv_text, chr(10), 1) = 'CleanedTweets,Tweets,Time,PolarityScore'
), cut AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || record, '(?s),("(?:[^"\\]|\\.)*"?[^,]*|[^,]*)', 1),
        lambda f: if(regexp_full_match(f, '(?s)".*"'), regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f)) AS fields
    FROM records
)
SELECT file_id, written_at, fields[1] AS cleaned_text, fields[2] AS raw_text,
       if(regexp_full_match(fields[3],
              '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{3}(Z|[+-](0\d|1[0-8]):[0-5]\d)'),
          make_timestamp(epoch_us(try_cast(fields[3] AS TIMESTAMPTZ))), NULL) AS stamped_at,
       fields[4] AS polarity,
       len(fields) = 4 AND stamped_at IS NOT NULL AND polarity IN ('Positive', 'Negative') AS is_good
FROM cut
