-- Uncancelled shifts started before 2026-03-15 12:00:00 with hours and rank by start.
SELECT worker_id, actual_starts_at, actual_ends_at, date_diff('hour', actual_starts_at, actual_ends_at)::BIGINT AS shift_length,
  id AS shift_id, (rank() OVER (PARTITION BY worker_id ORDER BY actual_starts_at))::INT AS completed_shift_n
FROM shifts WHERE is_cancelled = 0 AND actual_starts_at < TIMESTAMP '2026-03-15 12:00:00'
