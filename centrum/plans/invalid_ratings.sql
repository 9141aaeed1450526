-- Rating rows without a user or a rating, with the reason.
SELECT product_id, user_id, rating, rated_at, loaded_at,
       CASE WHEN user_id IS NULL THEN 'null_user' ELSE 'null_rating' END AS reason
FROM ratings WHERE user_id IS NULL OR rating IS NULL
