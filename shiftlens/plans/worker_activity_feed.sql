-- What workers did across all logs, numbered in time order.
WITH entries AS (
  SELECT recorded_at AS happened_at, 'log' AS source, id AS source_id, worker_id, shift_id, CAST(event AS VARCHAR) AS detail
  FROM (SELECT DISTINCT ON (id) * FROM worker_log) WHERE is_deleted = 0
  UNION ALL
  SELECT booked_at, 'booked', id, worker_id, shift_id, NULL FROM (SELECT DISTINCT ON (id) * FROM bookings)
  UNION ALL
  SELECT cancelled_at, 'booking_cancelled', id, worker_id, shift_id, NULL FROM (SELECT DISTINCT ON (id) * FROM bookings)
  WHERE cancelled_at IS NOT NULL
  UNION ALL
  SELECT created_at, 'quiz', id, user_id, NULL, NULL FROM (SELECT DISTINCT ON (id) * FROM quiz_scores)
  UNION ALL
  SELECT created_at, 'tier', id, worker_id, NULL, level FROM (SELECT DISTINCT ON (id) * FROM level_log)
)
SELECT row_number() OVER (ORDER BY happened_at, source, source_id) AS seq, * FROM entries
