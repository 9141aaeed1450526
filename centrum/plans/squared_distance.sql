-- Squared distance of every valid vector to the lowest-id valid vector.
WITH v AS (SELECT event_id, features FROM measurements
           WHERE features IS NOT NULL AND len(features) = 10
             AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x)))),
     q AS (SELECT features AS qf FROM v ORDER BY event_id LIMIT 1)
SELECT event_id, list_sum(list_transform(list_zip(features, qf), lambda z: (z[1] - z[2]) ^ 2)) AS sq_dist FROM v, q
