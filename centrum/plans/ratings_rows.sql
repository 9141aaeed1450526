-- The ratings table as it is.
SELECT product_id, user_id, rating, rated_at, loaded_at FROM ratings
