-- Exact silhouette of the stratified sample (t=100, seed 42).
WITH p AS (SELECT pickup_id AS id, lat, lon, zone AS c FROM pickups
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND zone IS NOT NULL),
     sizes AS (SELECT c, count(*) AS n FROM p GROUP BY c),
     pr AS (SELECT row_number() OVER () AS rid, p.*, sizes.n, ('0x' || substr(md5('42:' || CAST(p.id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u, least(100.0 / sizes.n, 1.0) AS prob
            FROM p JOIN sizes USING (c)),
     s AS (SELECT * FROM pr WHERE u <= prob),
     m AS (SELECT c, count(*) AS m FROM s GROUP BY c),
     d AS (SELECT x.rid, x.c AS own, y.c AS other, sum((x.lat - y.lat) ^ 2 + (x.lon - y.lon) ^ 2) AS dsum
           FROM s x, s y GROUP BY x.rid, x.c, y.c),
     e AS (SELECT d.rid,
                  max(CASE WHEN d.other = d.own THEN d.dsum / m.m END) AS a,
                  min(CASE WHEN d.other <> d.own THEN d.dsum / m.m END) AS b
           FROM d JOIN m ON m.c = d.other GROUP BY d.rid)
SELECT avg(CASE WHEN b IS NULL THEN NULL WHEN a = 0 AND b = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette, count(*) AS n_sampled FROM e
