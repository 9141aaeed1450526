-- Top 10 products over the valid rating feed lines.
WITH f AS (SELECT line_id, file_name, line_no, line, string_split(line, ',') AS fields FROM rating_lines),
     c AS (SELECT *, regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS third FROM f),
     k AS (SELECT *, CASE WHEN len(fields) < 3 THEN 'too_few_fields'
                          WHEN NOT regexp_full_match(third, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_rating'
                          WHEN NOT isfinite(TRY_CAST(third AS DOUBLE)) THEN 'bad_rating'
                     END AS reason FROM c)
, r AS (SELECT fields[1] AS product_id, fields[2] AS user_id, CAST(third AS DOUBLE) AS rating FROM k WHERE reason IS NULL),
     m AS (SELECT user_id, avg(rating) AS mean_rating FROM r GROUP BY user_id),
     s AS (SELECT r.product_id, max(r.rating - m.mean_rating) AS max_norm_rating
           FROM r JOIN m USING (user_id) GROUP BY r.product_id)
SELECT CAST(row_number() OVER (ORDER BY max_norm_rating DESC, product_id) AS INTEGER) AS rank,
       product_id, max_norm_rating
FROM s ORDER BY max_norm_rating DESC, product_id LIMIT 10
