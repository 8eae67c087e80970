-- Zips whose centres lie at most five miles apart, by comparing every zip with every other.
WITH places AS (
  SELECT zipcode, CAST(TRY_CAST(trim(split_part(geocode, ',', 1)) AS FLOAT) AS DOUBLE) AS lat,
         CAST(TRY_CAST(trim(substr(geocode, strpos(geocode, ',') + 1)) AS FLOAT) AS DOUBLE) AS lon
  FROM workers WHERE strpos(geocode, ',') > 0
  UNION ALL
  SELECT place_zipcode, place_latitude, place_longitude FROM businesses
), centres AS (
  SELECT zipcode, radians(avg(lat)) AS lat, radians(avg(lon)) AS lon
  FROM places
  WHERE regexp_full_match(zipcode, '[0-9]{5}') AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  GROUP BY zipcode
), pairs AS (
  SELECT a.zipcode, b.zipcode AS zipcode_5mi,
         2 * 6371008.8 * 0.000621371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS dist_mi
  FROM centres a, centres b
)
SELECT * FROM pairs WHERE dist_mi <= 5
