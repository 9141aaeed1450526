-- Average code-point length of the distinct words, truncated and exact.
WITH bodies AS (SELECT post_id AS post_id, regexp_replace(body, '(\r\n|\r|\n)$', '') AS b
                FROM posts WHERE body IS NOT NULL),
     line_lists AS (SELECT post_id, CASE WHEN b = '' THEN [''] ELSE string_split_regex(b, '\r\n|\r|\n') END AS parts FROM bodies),
     lines AS (SELECT post_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM line_lists),
     word_lists AS (SELECT post_id, line_no,
                           CASE WHEN line = '' THEN ['']
                                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END AS ws
                    FROM lines),
     words AS (SELECT post_id, line_no, unnest(ws) AS word, generate_subscripts(ws, 1) AS position FROM word_lists)
, d AS (SELECT DISTINCT word FROM words)
SELECT CAST(CASE WHEN count(*) > 0 THEN sum(length(word)) // count(*) END AS BIGINT) AS avg_word_length,
       CASE WHEN count(*) > 0 THEN sum(length(word)) / count(*) END AS avg_word_length_exact
FROM d
