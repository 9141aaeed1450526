-- Each user's current rating of each product: the latest rated, then the latest loaded, then the highest.
SELECT product_id, user_id, rating, rated_at, loaded_at
FROM ratings
WHERE user_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, user_id ORDER BY rated_at DESC, loaded_at DESC, rating DESC) = 1
