-- Points per zone.
WITH p AS (SELECT pickup_id AS id, lat, lon, zone AS c FROM pickups
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND zone IS NOT NULL),
     sizes AS (SELECT c, count(*) AS n FROM p GROUP BY c)
SELECT c AS cluster, n AS cluster_size FROM sizes
