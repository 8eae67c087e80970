-- Past cancelled shifts per template business under the business-feature exclusions.
WITH f AS (
  SELECT s.*, g.starts_at, t.business_id
  FROM shifts s JOIN shift_groups g ON g.id = s.shift_group_id
  JOIN gig_templates t ON t.id = s.gig_id JOIN companies c ON c.id = t.company_id
  WHERE coalesce(t.position_fk_id <> 25, false) AND t.is_draft = 0 AND c.is_internal_only = 0
    AND s.shift_group_id NOT IN (SELECT overbook_shiftgroup_id FROM shift_groups WHERE overbook_shiftgroup_id IS NOT NULL)
)
SELECT business_id, count(*)::BIGINT AS rv_int_total_cancelled_shifts,
  count(worker_id)::BIGINT AS rv_int_cancelled_filled_shifts
FROM f WHERE is_cancelled = 1 AND starts_at < TIMESTAMP '2026-03-15 00:00:00'
GROUP BY business_id
