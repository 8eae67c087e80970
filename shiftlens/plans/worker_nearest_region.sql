-- The region centre nearest to each worker's home, on a sphere of radius 3961 miles.
WITH points AS (
  SELECT 'home' AS kind, id, geocode FROM workers UNION ALL SELECT 'centre', id, geocode FROM regions
), parts AS (
  SELECT kind, id,
         CASE WHEN strpos(geocode, ',') > 0 THEN TRY_CAST(trim(split_part(geocode, ',', 1)) AS FLOAT) END AS lat,
         CASE WHEN strpos(geocode, ',') > 0
              THEN TRY_CAST(trim(substr(geocode, strpos(geocode, ',') + 1)) AS FLOAT) END AS lon
  FROM points
), ranked AS (
  SELECT h.id AS worker_id, c.id AS region_id,
         2 * 3961 * asin(sqrt(least(1.0, pow(sin((radians(c.lat::DOUBLE) - radians(h.lat::DOUBLE)) / 2), 2)
           + cos(radians(h.lat::DOUBLE)) * cos(radians(c.lat::DOUBLE))
             * pow(sin((radians(c.lon::DOUBLE) - radians(h.lon::DOUBLE)) / 2), 2)))) AS dist_mi
  FROM parts h JOIN parts c ON h.kind = 'home' AND c.kind = 'centre'
  WHERE h.lat IS NOT NULL AND h.lon IS NOT NULL AND c.lat IS NOT NULL AND c.lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY dist_mi, c.id) = 1
)
SELECT w.id AS worker_id, r.region_id, r.dist_mi, r.dist_mi * 1.60934 AS dist_km
FROM workers w LEFT JOIN ranked r ON r.worker_id = w.id
