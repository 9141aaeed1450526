-- Top 10 parts by highest customer-mean-centred quantity over order lines.
WITH r AS (SELECT l.l_partkey AS product_id, o.o_custkey AS user_id, l.l_quantity AS rating
           FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey
           WHERE l.l_partkey IS NOT NULL AND o.o_custkey IS NOT NULL AND l.l_quantity IS NOT NULL),
     m AS (SELECT user_id, avg(rating) AS mean_rating FROM r GROUP BY user_id),
     s AS (SELECT r.product_id, max(r.rating - m.mean_rating) AS max_norm_rating
           FROM r JOIN m USING (user_id) GROUP BY r.product_id)
SELECT CAST(row_number() OVER (ORDER BY max_norm_rating DESC, product_id) AS INTEGER) AS rank,
       CAST(product_id AS BIGINT) AS product_id, max_norm_rating
FROM s ORDER BY max_norm_rating DESC, product_id LIMIT 10
