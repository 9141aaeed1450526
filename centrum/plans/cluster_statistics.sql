-- Per zone: points, centroid and sum of squared distances to it.
WITH p AS (SELECT pickup_id AS id, lat, lon, zone AS c FROM pickups
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND zone IS NOT NULL),
     sizes AS (SELECT c, count(*) AS n FROM p GROUP BY c),
     m AS (SELECT c, count(*) AS n, avg(lat) AS mlat, avg(lon) AS mlon FROM p GROUP BY c)
SELECT m.c AS cluster, m.n, [m.mlat, m.mlon] AS centroid, sum((p.lat - m.mlat) ^ 2 + (p.lon - m.mlon) ^ 2) AS sse
FROM p JOIN m USING (c) GROUP BY m.c, m.n, m.mlat, m.mlon
