-- Per-user count, mean rating and distinct products over usable ratings.
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, count(DISTINCT product_id) AS n_products
FROM (SELECT * FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL) AS r
GROUP BY user_id
