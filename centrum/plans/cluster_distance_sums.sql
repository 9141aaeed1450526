-- Per point and zone: summed squared distance to that zone's sampled points (t=100, seed 42).
WITH p AS (SELECT pickup_id AS id, lat, lon, zone AS c FROM pickups
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND zone IS NOT NULL),
     sizes AS (SELECT c, count(*) AS n FROM p GROUP BY c),
     pr AS (SELECT row_number() OVER () AS rid, p.*, sizes.n, ('0x' || substr(md5('42:' || CAST(p.id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u, least(100.0 / sizes.n, 1.0) AS prob
            FROM p JOIN sizes USING (c)),
     s AS (SELECT * FROM pr WHERE u <= prob),
     d AS (SELECT x.rid, x.id, x.c AS own, o.c AS other,
                  coalesce(sum((x.lat - y.lat) ^ 2 + (x.lon - y.lon) ^ 2), 0) AS dsum
           FROM pr x CROSS JOIN sizes o LEFT JOIN s y ON y.c = o.c
           GROUP BY x.rid, x.id, x.c, o.c),
     ab AS (SELECT d.rid, any_value(d.id) AS id, any_value(d.own) AS c,
                   max(CASE WHEN d.other = d.own THEN d.dsum / least(100.0, sizes.n) END) AS a,
                   min(CASE WHEN d.other <> d.own THEN d.dsum / least(100.0, sizes.n) END) AS b
            FROM d JOIN sizes ON sizes.c = d.other GROUP BY d.rid)
SELECT id AS pickup_id, own AS cluster, other AS to_cluster, dsum AS dist_sum FROM d
