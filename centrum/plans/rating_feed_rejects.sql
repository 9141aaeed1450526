-- Invalid rating feed lines with the reason.
WITH f AS (SELECT line_id, file_name, line_no, line, string_split(line, ',') AS fields FROM rating_lines),
     c AS (SELECT *, regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS third FROM f),
     k AS (SELECT *, CASE WHEN len(fields) < 3 THEN 'too_few_fields'
                          WHEN NOT regexp_full_match(third, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_rating'
                          WHEN NOT isfinite(TRY_CAST(third AS DOUBLE)) THEN 'bad_rating'
                     END AS reason FROM c)
SELECT line_id, file_name, line_no, line, reason FROM k WHERE reason IS NOT NULL
