-- Bookings (distinct, on existing shifts and groups) paired with the same-rank
-- cancellation of the same worker and shift, with the urgent label.
WITH b AS (
  SELECT d.*, g.starts_at, rank() OVER (PARTITION BY d.worker_id, d.shift_id ORDER BY d.created_at) AS rk
  FROM (SELECT DISTINCT worker_id, shift_id, created_at FROM worker_log WHERE event = 9) d
  JOIN shifts s ON s.id = d.shift_id JOIN shift_groups g ON g.id = s.shift_group_id
), c AS (
  SELECT worker_id, shift_id, created_at, rank() OVER (PARTITION BY worker_id, shift_id ORDER BY created_at) AS rk
  FROM worker_log WHERE event = 10
)
SELECT b.shift_id, b.worker_id, b.created_at AS booked_time, b.rk::INT AS booked_shift_n, c.created_at AS pro_cancel_time,
  CASE WHEN date_diff('hour', c.created_at, b.starts_at) < 25 THEN 1 ELSE 0 END AS urgent_defect_shift
FROM b LEFT JOIN c ON c.worker_id = b.worker_id AND c.shift_id = b.shift_id AND c.rk = b.rk
