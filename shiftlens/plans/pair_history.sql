-- Past assignments and unassignments per worker and known business, leaving out
-- the pair's latest past shift (by start, then shift id).
WITH flags AS (
  SELECT worker_id, shift_id, max(CASE WHEN event = 9 THEN 1 ELSE 0 END) AS f9,
         max(CASE WHEN event = 10 THEN 1 ELSE 0 END) AS f10
  FROM worker_log WHERE shift_id IS NOT NULL AND is_deleted = 0 GROUP BY worker_id, shift_id
), placed AS (
  SELECT f.*, b.id AS business_id, b.region,
         row_number() OVER (PARTITION BY f.worker_id, b.id ORDER BY g.starts_at DESC, f.shift_id DESC) AS rn
  FROM flags f JOIN shifts s ON s.id = f.shift_id JOIN shift_groups g ON g.id = s.shift_group_id
  JOIN gig_templates t ON t.id = s.gig_id JOIN businesses b ON b.id = t.business_id
  WHERE g.starts_at < TIMESTAMP '2026-03-15 12:00:00'
)
SELECT DATE '2026-03-14' AS ds, worker_id AS id_worker_id, business_id AS id_business_id,
  coalesce(max(region), -1)::INT AS mc_business_region,
  sum(CASE WHEN rn > 1 THEN f9 ELSE 0 END)::BIGINT AS rv_int_running_assigneds_with_business,
  sum(CASE WHEN rn > 1 THEN f10 ELSE 0 END)::BIGINT AS rv_int_running_unassigneds_with_business
FROM placed GROUP BY worker_id, business_id
