-- Shifts with a rating outside 1 to 5.
SELECT id, rating_by_worker, rating_by_business FROM shifts
WHERE coalesce(rating_by_worker < 1 OR rating_by_worker > 5, false) OR coalesce(rating_by_business < 1 OR rating_by_business > 5, false)
