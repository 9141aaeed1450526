-- Nearest of the six lowest-id valid vectors for every valid vector, lowest index on a tie.
WITH v AS (SELECT event_id, features FROM measurements
           WHERE features IS NOT NULL AND len(features) = 10
             AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x)))),
     cs AS (SELECT CAST(row_number() OVER (ORDER BY event_id) - 1 AS INTEGER) AS j, features AS cf FROM v ORDER BY event_id LIMIT 6),
     d AS (SELECT v.event_id, cs.j, list_sum(list_transform(list_zip(v.features, cs.cf), lambda z: (z[1] - z[2]) ^ 2)) AS dist FROM v, cs),
     r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY dist, j) AS k FROM d)
SELECT event_id, j AS cluster, dist AS sq_dist FROM r WHERE k = 1
