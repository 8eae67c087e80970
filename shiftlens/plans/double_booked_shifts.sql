-- Pairs of shifts that one worker holds at the same time, by comparing all shifts of a worker.
WITH held AS (
  SELECT s.id, s.worker_id, g.starts_at, g.ends_at
  FROM shifts s JOIN shift_groups g ON g.id = s.shift_group_id
  WHERE s.worker_id IS NOT NULL AND s.is_cancelled = 0 AND g.ends_at > g.starts_at
)
SELECT a.worker_id, a.id AS first_shift_id, b.id AS second_shift_id,
       greatest(a.starts_at, b.starts_at) AS overlap_starts_at, least(a.ends_at, b.ends_at) AS overlap_ends_at
FROM held a JOIN held b ON a.worker_id = b.worker_id AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
WHERE (a.starts_at, a.id) < (b.starts_at, b.id)
