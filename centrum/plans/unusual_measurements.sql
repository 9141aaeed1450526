-- The 100 valid measurement vectors that are furthest from their 10th nearest neighbour.
WITH points AS MATERIALIZED (SELECT event_id, features FROM measurements
                WHERE len(features) = 10 AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR NOT isfinite(x)))),
     near AS (SELECT a.event_id, min(list_distance(a.features, b.features), 10) AS distances
              FROM points a JOIN points b ON a.event_id <> b.event_id GROUP BY a.event_id),
     scored AS (SELECT event_id, round(distances[10], 6) AS score FROM near WHERE len(distances) = 10)
SELECT CAST(row_number() OVER (ORDER BY score DESC, event_id) AS INTEGER) AS rank, event_id, score
FROM scored ORDER BY score DESC, event_id LIMIT 100
