-- Share of workers with a geocode when outside [0.95, 1].
SELECT share FROM (SELECT count(geocode)::DOUBLE / count(*) AS share FROM workers)
WHERE share IS NOT NULL AND (share < 0.95 OR share > 1)
