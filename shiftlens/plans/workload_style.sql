-- Tenure and workload label per booking from completed shifts overlapping the
-- previous 168 and 48 hours (plain interval join).
WITH b AS (
  SELECT d.*, g.starts_at, rank() OVER (PARTITION BY d.worker_id, d.shift_id ORDER BY d.created_at) AS rk
  FROM (SELECT DISTINCT worker_id, shift_id, created_at FROM worker_log WHERE event = 9) d
  JOIN shifts s ON s.id = d.shift_id JOIN shift_groups g ON g.id = s.shift_group_id
), c AS (
  SELECT worker_id, shift_id, created_at, rank() OVER (PARTITION BY worker_id, shift_id ORDER BY created_at) AS rk
  FROM worker_log WHERE event = 10
), pairs AS (
  SELECT b.shift_id, b.worker_id, b.created_at AS booked_time FROM b
  LEFT JOIN c ON c.worker_id = b.worker_id AND c.shift_id = b.shift_id AND c.rk = b.rk
), bk AS (SELECT DISTINCT worker_id, shift_id, booked_time FROM pairs),
comp AS (
  SELECT worker_id, actual_starts_at, actual_ends_at, date_diff('hour', actual_starts_at, actual_ends_at) AS len,
    rank() OVER (PARTITION BY worker_id ORDER BY actual_starts_at) AS n
  FROM shifts WHERE is_cancelled = 0 AND actual_starts_at < TIMESTAMP '2026-03-15 12:00:00'
), hrs AS (
  SELECT bk.worker_id, bk.shift_id, bk.booked_time,
    sum(c.len) FILTER (WHERE c.actual_ends_at > bk.booked_time - INTERVAL 168 HOUR) AS week_hours,
    coalesce(sum(c.len) FILTER (WHERE c.actual_ends_at > bk.booked_time - INTERVAL 48 HOUR), 0) AS h48
  FROM bk LEFT JOIN comp c ON c.worker_id = bk.worker_id AND c.actual_starts_at <= bk.booked_time
  GROUP BY 1, 2, 3
)
SELECT h.worker_id, h.shift_id, h.booked_time, f.actual_ends_at AS first_shift_end,
  CASE WHEN f.actual_ends_at IS NULL OR date_diff('day', f.actual_ends_at, h.booked_time) < 15 THEN 'F14'
       WHEN h.week_hours = 0 THEN 'inertia'
       WHEN h.week_hours > 50 OR h.h48 > 23 THEN 'overworked'
       WHEN h.week_hours > 36 OR h.h48 > 15 THEN 'fulltime'
       ELSE 'multi_app' END AS shift_style
FROM hrs h LEFT JOIN comp f ON f.worker_id = h.worker_id AND f.n = 1
