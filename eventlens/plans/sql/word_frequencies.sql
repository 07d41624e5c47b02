-- Occurrences of each word: trailing spaces removed, then split on every
-- single space; a non-empty all-space line has no words.
SELECT word, count(*) AS n
FROM (
    SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM text_lines
)
GROUP BY word
