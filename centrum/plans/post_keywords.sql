-- The 5 words of each post with the highest tf-idf, found in at least 2 posts but not in all.
WITH bodies AS (SELECT post_id AS post_id, regexp_replace(body, '(\r\n|\r|\n)$', '') AS b
                FROM (SELECT DISTINCT post_id, body FROM posts) WHERE body IS NOT NULL),
     line_lists AS (SELECT post_id, CASE WHEN b = '' THEN [''] ELSE string_split_regex(b, '\r\n|\r|\n') END AS parts FROM bodies),
     lines AS (SELECT post_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM line_lists),
     word_lists AS (SELECT post_id, line_no,
                           CASE WHEN line = '' THEN ['']
                                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END AS ws
                    FROM lines),
     words AS (SELECT post_id, line_no, unnest(ws) AS word, generate_subscripts(ws, 1) AS position FROM word_lists),
     counts AS (SELECT post_id, word, count(*) AS n FROM words WHERE word <> '' GROUP BY post_id, word),
     spread AS (SELECT word, count(*) AS n_posts FROM counts GROUP BY word),
     scored AS (SELECT post_id, word, n, n_posts,
                       round(n * ln((SELECT count(DISTINCT post_id) FROM posts WHERE body IS NOT NULL) / n_posts), 6) AS score
                FROM counts JOIN spread USING (word) WHERE n_posts >= 2),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0)
SELECT post_id, CAST(rank AS INTEGER) AS rank, word, score, n, n_posts FROM ranked WHERE rank <= 5
