-- Top 10 products by highest user-mean-centred rating, ties by product id.
WITH r AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL),
     m AS (SELECT user_id, avg(rating) AS mean_rating FROM r GROUP BY user_id),
     s AS (SELECT r.product_id, max(r.rating - m.mean_rating) AS max_norm_rating
           FROM r JOIN m USING (user_id) GROUP BY r.product_id)
SELECT CAST(row_number() OVER (ORDER BY max_norm_rating DESC, product_id) AS INTEGER) AS rank,
       product_id, max_norm_rating
FROM s ORDER BY max_norm_rating DESC, product_id LIMIT 10
