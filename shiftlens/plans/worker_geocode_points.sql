-- Worker home geocodes as two 32-bit coordinates.
SELECT id,
  CASE WHEN strpos(geocode, ',') > 0 THEN TRY_CAST(trim(split_part(geocode, ',', 1)) AS FLOAT) END AS lat,
  CASE WHEN strpos(geocode, ',') > 0 THEN TRY_CAST(trim(substr(geocode, strpos(geocode, ',') + 1)) AS FLOAT) END AS lon
FROM workers
