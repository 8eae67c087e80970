-- Hospitality or Light Industrial per company of the business summary.
WITH f AS (
  SELECT s.*, g.starts_at, g.created_at AS group_created_at, t.business_id, t.company_id, t.position_fk_id,
         c.business_type_reference, c.business_type_name
  FROM shifts s JOIN shift_groups g ON g.id = s.shift_group_id
  JOIN gig_templates t ON t.id = s.gig_id JOIN companies c ON c.id = t.company_id
  WHERE coalesce(t.position_fk_id <> 25, false) AND t.is_draft = 0 AND c.is_internal_only = 0
    AND s.shift_group_id NOT IN (SELECT overbook_shiftgroup_id FROM shift_groups WHERE overbook_shiftgroup_id IS NOT NULL)
), summary AS (
  SELECT DISTINCT company_id FROM f
  WHERE is_cancelled = 0 AND starts_at < TIMESTAMP '2026-03-15 00:00:00' AND business_id IS NOT NULL
), hosp AS (
  SELECT DISTINCT company_id FROM f
  WHERE is_cancelled = 0 AND worker_id IS NOT NULL AND position_fk_id NOT IN (29, 30, 31, 37, 39, 42, 46)
    AND business_type_reference IS NOT NULL AND business_type_reference <> 5
    AND group_created_at < TIMESTAMP '2026-03-15 00:00:00'
)
SELECT s.company_id, CASE WHEN h.company_id IS NOT NULL THEN 'Hospitality' ELSE 'Light Industrial' END AS mc_str_partner_type
FROM summary s LEFT JOIN hosp h ON h.company_id = s.company_id
