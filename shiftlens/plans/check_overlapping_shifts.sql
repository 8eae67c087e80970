-- Completed-shift ranges of a worker that are open, inverted, empty or overlap the next one.
WITH r AS (
  SELECT id, worker_id, actual_starts_at AS lo, actual_ends_at AS hi,
    lead(actual_starts_at) OVER (PARTITION BY worker_id ORDER BY actual_starts_at, id) AS nxt
  FROM shifts WHERE worker_id IS NOT NULL AND actual_starts_at IS NOT NULL
)
SELECT id, worker_id, CASE WHEN hi IS NULL THEN 'open' WHEN hi < lo THEN 'inverted' WHEN hi = lo THEN 'empty'
  WHEN nxt IS NOT NULL AND hi > nxt THEN 'overlap' END AS reason
FROM r WHERE hi IS NULL OR hi <= lo OR (nxt IS NOT NULL AND hi > nxt)
