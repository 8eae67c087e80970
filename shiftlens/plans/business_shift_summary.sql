-- Per business, company and business type: past uncancelled shifts under the
-- business-feature exclusions, with fill, W-2 count, ratings and rates.
WITH f AS (
  SELECT s.*, g.starts_at, t.business_id, t.company_id, t.w2_employees_only, c.business_type_name
  FROM shifts s JOIN shift_groups g ON g.id = s.shift_group_id
  JOIN gig_templates t ON t.id = s.gig_id JOIN companies c ON c.id = t.company_id
  WHERE coalesce(t.position_fk_id <> 25, false) AND t.is_draft = 0 AND c.is_internal_only = 0
    AND s.shift_group_id NOT IN (SELECT overbook_shiftgroup_id FROM shift_groups WHERE overbook_shiftgroup_id IS NOT NULL)
)
SELECT f.business_id AS id_business_id, f.company_id AS id_company_id, f.business_type_name AS mc_str_business_type,
  coalesce(max(b.region), -1)::INT AS mc_int_business_region, max(r.displayname) AS mc_str_business_region_name,
  max(b.place_timezone) AS mc_str_business_timezone,
  count(*)::BIGINT AS rv_int_total_shifts, count(f.worker_id)::BIGINT AS rv_int_total_filled_shifts,
  sum(f.w2_employees_only)::BIGINT AS rv_int_w2_employees_only,
  avg(f.rating_by_worker) AS rv_float_avg_business_rating_by_worker,
  count(*) FILTER (WHERE f.worker_id IS NOT NULL AND f.rating_by_worker IS NOT NULL)::BIGINT AS rv_int_total_ratings_by_workers,
  avg(f.rating_by_business) AS rv_float_avg_worker_rating_by_business,
  count(*) FILTER (WHERE f.worker_id IS NOT NULL AND f.rating_by_business IS NOT NULL)::BIGINT AS rv_int_total_ratings_by_business,
  avg(f.business_rate_usd) FILTER (WHERE f.worker_id IS NOT NULL) AS rv_float_avg_filled_shift_business_rate,
  avg(f.business_rate_usd) FILTER (WHERE f.worker_id IS NULL) AS rv_float_avg_unfilled_shift_business_rate,
  avg(f.applicant_rate_usd) FILTER (WHERE f.worker_id IS NOT NULL) AS rv_float_avg_filled_shift_applicant_rate,
  avg(f.applicant_rate_usd) FILTER (WHERE f.worker_id IS NULL) AS rv_float_avg_unfilled_shift_applicant_rate
FROM f LEFT JOIN businesses b ON b.id = f.business_id LEFT JOIN regions r ON r.id = b.place_regionmapping_id
WHERE f.is_cancelled = 0 AND f.starts_at < TIMESTAMP '2026-03-15 00:00:00' AND f.business_id IS NOT NULL
GROUP BY 1, 2, 3
