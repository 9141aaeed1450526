-- Documents, lines, distinct words and their average length over the document texts.
WITH bodies AS (SELECT doc_id AS post_id, regexp_replace(text, '(\r\n|\r|\n)$', '') AS b
                FROM documents WHERE text IS NOT NULL),
     line_lists AS (SELECT post_id, CASE WHEN b = '' THEN [''] ELSE string_split_regex(b, '\r\n|\r|\n') END AS parts FROM bodies),
     lines AS (SELECT post_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM line_lists),
     word_lists AS (SELECT post_id, line_no,
                           CASE WHEN line = '' THEN ['']
                                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END AS ws
                    FROM lines),
     words AS (SELECT post_id, line_no, unnest(ws) AS word, generate_subscripts(ws, 1) AS position FROM word_lists)
, d AS (SELECT DISTINCT word FROM words),
     docs AS (SELECT count(*) AS n_documents FROM documents WHERE text IS NOT NULL),
     nl AS (SELECT count(*) AS n_lines FROM lines),
     w AS (SELECT count(*) AS n_distinct_words, sum(length(word)) AS total FROM d)
SELECT docs.n_documents, nl.n_lines, w.n_distinct_words,
       CAST(CASE WHEN w.n_distinct_words > 0 THEN w.total // w.n_distinct_words END AS BIGINT) AS avg_word_length,
       CASE WHEN w.n_distinct_words > 0 THEN w.total / w.n_distinct_words END AS avg_word_length_exact
FROM docs, nl, w
