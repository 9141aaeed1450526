-- Measurement vectors that are not 10-dimensional points, with the first reason.
SELECT event_id,
       CASE WHEN features IS NULL THEN 'null_vector'
            WHEN len(features) <> 10 THEN 'wrong_length'
            WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_value'
            ELSE 'nan_value' END AS reason,
       CAST(len(features) AS INTEGER) AS n_values
FROM measurements
WHERE features IS NULL OR len(features) <> 10
   OR list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x)))
