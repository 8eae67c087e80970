-- Per company: first filled shift date on a fixed UTC-7 clock and the tenure
-- labels relative to 2026-03-14 (today's midnight on that clock).
WITH f AS (
  SELECT s.*, g.starts_at, t.company_id
  FROM shifts s JOIN shift_groups g ON g.id = s.shift_group_id
  JOIN gig_templates t ON t.id = s.gig_id JOIN companies c ON c.id = t.company_id
  WHERE coalesce(t.position_fk_id <> 25, false) AND t.is_draft = 0 AND c.is_internal_only = 0
    AND s.shift_group_id NOT IN (SELECT overbook_shiftgroup_id FROM shift_groups WHERE overbook_shiftgroup_id IS NOT NULL)
), firsts AS (
  SELECT company_id, (min(starts_at) FILTER (WHERE worker_id IS NOT NULL) - INTERVAL 7 HOUR)::DATE AS first_gig_date
  FROM f WHERE is_cancelled = 0 GROUP BY company_id
)
SELECT company_id, first_gig_date,
  CASE WHEN date_trunc('week', first_gig_date) = date_trunc('week', DATE '2026-03-14') THEN 'New Partner'
       ELSE 'Existing Partner' END AS mc_str_partner_status,
  CASE WHEN date_diff('day', first_gig_date, DATE '2026-03-14') <= 30 THEN 'F30' ELSE 'Existing' END AS mc_str_partner_period
FROM firsts
