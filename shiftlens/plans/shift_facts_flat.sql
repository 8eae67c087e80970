-- One flat row per shift with optional lookups.
SELECT s.id AS shift_id, s.shift_group_id, s.worker_id, t.business_id, b.company_id, b.name AS business_name,
  c.name AS company_name, r.displayname AS biz_region_name, c.business_type_name AS business_type,
  t.position_name AS gig_position, g.created_at, g.starts_at, g.ends_at, s.actual_starts_at,
  g.booking_applicant_rate_usd, s.is_cancelled
FROM shifts s LEFT JOIN shift_groups g ON g.id = s.shift_group_id LEFT JOIN gig_templates t ON t.id = s.gig_id
LEFT JOIN businesses b ON b.id = t.business_id LEFT JOIN regions r ON r.id = b.regionmapping_id
LEFT JOIN companies c ON c.id = b.company_id
