-- Pickups without coordinates or zone, with the reason.
SELECT pickup_id, CASE WHEN lat IS NULL OR lon IS NULL THEN 'null_coordinates' ELSE 'null_zone' END AS reason
FROM pickups WHERE lat IS NULL OR lon IS NULL OR zone IS NULL
