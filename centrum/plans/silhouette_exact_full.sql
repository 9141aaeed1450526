-- Exact silhouette of the zone labels, as a literal pairwise join.
WITH p AS (SELECT pickup_id AS id, lat, lon, zone AS c FROM pickups
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND zone IS NOT NULL),
     sizes AS (SELECT c, count(*) AS n FROM p GROUP BY c),
     pr AS (SELECT row_number() OVER () AS rid, * FROM p),
     d AS (SELECT x.rid, x.c AS own, y.c AS other, sum((x.lat - y.lat) ^ 2 + (x.lon - y.lon) ^ 2) AS dsum
           FROM pr x, pr y GROUP BY x.rid, x.c, y.c),
     ab AS (SELECT d.rid, any_value(d.own) AS c,
                   max(CASE WHEN d.other = d.own THEN d.dsum / sizes.n END) AS a,
                   min(CASE WHEN d.other <> d.own THEN d.dsum / sizes.n END) AS b
            FROM d JOIN sizes ON sizes.c = d.other GROUP BY d.rid)
SELECT avg(CASE WHEN b IS NULL THEN NULL WHEN a = 0 AND b = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette, count(*) AS n_points FROM ab
