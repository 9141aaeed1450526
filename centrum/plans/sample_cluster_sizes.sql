-- Per zone: size, expected sample size and sampled points (t=100, seed 42).
WITH p AS (SELECT pickup_id AS id, lat, lon, zone AS c FROM pickups
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND zone IS NOT NULL),
     sizes AS (SELECT c, count(*) AS n FROM p GROUP BY c),
     pr AS (SELECT row_number() OVER () AS rid, p.*, sizes.n, ('0x' || substr(md5('42:' || CAST(p.id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u, least(100.0 / sizes.n, 1.0) AS prob
            FROM p JOIN sizes USING (c)),
     s AS (SELECT * FROM pr WHERE u <= prob)
SELECT c AS cluster, n AS cluster_size, least(100.0, n) AS expected_size, count(*) FILTER (WHERE u <= prob) AS sample_size
FROM pr GROUP BY c, n
