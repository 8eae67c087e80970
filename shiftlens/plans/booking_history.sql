-- The late-cancel training table in plain join form: every shift with a group,
-- its bookings and paired cancellations, and the booking worker's completed
-- shifts and other-shift defects strictly before the booking (largest ranks).
WITH b AS (
  SELECT d.*, g.starts_at, rank() OVER (PARTITION BY d.worker_id, d.shift_id ORDER BY d.created_at) AS rk
  FROM (SELECT DISTINCT worker_id, shift_id, created_at FROM worker_log WHERE event = 9) d
  JOIN shifts s ON s.id = d.shift_id JOIN shift_groups g ON g.id = s.shift_group_id
), c AS (
  SELECT worker_id, shift_id, created_at, rank() OVER (PARTITION BY worker_id, shift_id ORDER BY created_at) AS rk
  FROM worker_log WHERE event = 10
), pairs AS (
  SELECT b.shift_id, b.worker_id, b.created_at AS booked_time, c.created_at AS pro_cancel_time,
    CASE WHEN date_diff('hour', c.created_at, b.starts_at) < 25 THEN 1 ELSE 0 END AS urgent
  FROM b LEFT JOIN c ON c.worker_id = b.worker_id AND c.shift_id = b.shift_id AND c.rk = b.rk
), per_worker AS (
  SELECT worker_id, shift_id, booked_time, rank() OVER (PARTITION BY worker_id ORDER BY booked_time) AS wn
  FROM (SELECT DISTINCT worker_id, shift_id, booked_time FROM pairs)
), sc AS (
  SELECT worker_id, actual_starts_at, rank() OVER (PARTITION BY worker_id ORDER BY actual_starts_at) AS n
  FROM shifts WHERE is_cancelled = 0 AND actual_starts_at < TIMESTAMP '2026-03-15 12:00:00'
), df AS (
  SELECT *, rank() OVER (PARTITION BY worker_id ORDER BY created_at) AS dn FROM (
    SELECT DISTINCT l.created_at, l.shift_id, l.worker_id, g.starts_at
    FROM worker_log l JOIN shifts s ON s.id = l.shift_id JOIN shift_groups g ON g.id = s.shift_group_id
    WHERE l.event IN (15, 26, 43) AND date_diff('hour', l.created_at, g.starts_at) < 25)
), bk AS (
  SELECT p.worker_id, p.shift_id, p.booked_time,
    (SELECT max(actual_starts_at) FROM sc WHERE sc.worker_id = p.worker_id AND sc.actual_starts_at < p.booked_time) AS last_completed_shift,
    (SELECT min(actual_starts_at) FROM sc WHERE sc.worker_id = p.worker_id AND sc.actual_starts_at < p.booked_time) AS first_completed_shift,
    coalesce((SELECT max(n) FROM sc WHERE sc.worker_id = p.worker_id AND sc.actual_starts_at < p.booked_time), 0) AS n_completed_shifts,
    coalesce((SELECT max(dn) FROM df WHERE df.worker_id = p.worker_id AND df.created_at < p.booked_time AND df.shift_id <> p.shift_id), 0) AS n_defects,
    (SELECT max(created_at) FROM df WHERE df.worker_id = p.worker_id AND df.created_at < p.booked_time AND df.shift_id <> p.shift_id) AS last_defect_time
  FROM (SELECT DISTINCT worker_id, shift_id, booked_time FROM pairs) p
)
SELECT s.shift_group_id, s.id AS shift_id, t.business_id, bz.name AS business_name, t.position_name AS gig_position,
  r.displayname AS biz_region_name, p.worker_id, g.starts_at AS shift_starttime, g.ends_at AS shift_enddate,
  date_diff('hour', g.starts_at, g.ends_at)::BIGINT AS shift_length, p.booked_time, p.pro_cancel_time,
  coalesce(p.urgent, 0)::INT AS urgent_defect_shift, w.wn::INT AS booked_shift_n,
  CASE WHEN g.booking_applicant_rate_usd < 15 THEN 1 WHEN g.booking_applicant_rate_usd < 25 THEN 2
       WHEN g.booking_applicant_rate_usd < 40 THEN 3 WHEN g.booking_applicant_rate_usd >= 40 THEN 4 ELSE 5 END AS wage_bucket_num,
  g.booking_applicant_rate_usd, bk.last_completed_shift, bk.first_completed_shift,
  coalesce(bk.n_completed_shifts, 0)::INT AS n_completed_shifts, coalesce(bk.n_defects, 0)::INT AS n_defects,
  bk.last_defect_time
FROM shifts s JOIN shift_groups g ON g.id = s.shift_group_id
LEFT JOIN gig_templates t ON t.id = s.gig_id LEFT JOIN businesses bz ON bz.id = t.business_id
LEFT JOIN regions r ON r.id = bz.regionmapping_id
LEFT JOIN pairs p ON p.shift_id = s.id
LEFT JOIN per_worker w ON w.worker_id = p.worker_id AND w.shift_id = p.shift_id AND w.booked_time = p.booked_time
LEFT JOIN bk ON bk.worker_id = p.worker_id AND bk.shift_id = p.shift_id AND bk.booked_time = p.booked_time
