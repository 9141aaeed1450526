-- Per product: the highest user-mean-centred rating and the number of usable rows.
WITH r AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL),
     m AS (SELECT user_id, avg(rating) AS mean_rating FROM r GROUP BY user_id)
SELECT r.product_id, max(r.rating - m.mean_rating) AS max_norm_rating, count(*) AS n_ratings
FROM r JOIN m USING (user_id)
GROUP BY r.product_id
