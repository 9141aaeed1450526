-- Every usable rating minus its user's mean rating.
WITH r AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL),
     m AS (SELECT user_id, avg(rating) AS mean_rating FROM r GROUP BY user_id)
SELECT r.product_id, r.user_id, r.rated_at, r.rating - m.mean_rating AS norm_rating
FROM r JOIN m USING (user_id)
