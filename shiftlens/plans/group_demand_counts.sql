-- Per shift group: seats, fill, cancellations and group labels.
WITH flat AS (
  SELECT s.id AS shift_id, s.shift_group_id, s.worker_id, s.actual_starts_at, s.is_cancelled,
    g.created_at, g.starts_at, g.ends_at, g.booking_applicant_rate_usd AS rate,
    c.has_enabled_position_rate, c.business_type_reference
  FROM shifts s LEFT JOIN shift_groups g ON g.id = s.shift_group_id LEFT JOIN gig_templates t ON t.id = s.gig_id
  LEFT JOIN businesses b ON b.id = t.business_id LEFT JOIN companies c ON c.id = b.company_id
), agg AS (
  SELECT shift_group_id, count(DISTINCT shift_id) AS requested_pros,
    count(DISTINCT CASE WHEN actual_starts_at IS NOT NULL AND is_cancelled = 0 THEN worker_id END) AS fill_0d,
    sum(is_cancelled) AS bus_cancel, max(starts_at) AS starts_at, max(ends_at) AS ends_at,
    max(created_at) AS created_at, max(rate) AS rate, max(has_enabled_position_rate) AS fixed,
    max(business_type_reference) AS btype
  FROM flat GROUP BY shift_group_id
)
SELECT shift_group_id, requested_pros::BIGINT AS requested_pros, fill_0d::BIGINT AS fill_0d,
  bus_cancel::BIGINT AS bus_cancel, (requested_pros - bus_cancel)::BIGINT AS final_requested,
  CASE WHEN dayofweek(starts_at) IN (0, 6) THEN 1 ELSE 0 END AS weekend_gig,
  CASE WHEN hour(starts_at) > 18 THEN 1 ELSE 0 END AS night,
  date_diff('hour', starts_at, ends_at)::BIGINT AS shift_length,
  date_diff('hour', starts_at, ends_at) * rate AS total_shift_wages,
  CASE WHEN rate < 15 THEN 1 WHEN rate < 25 THEN 2 WHEN rate < 40 THEN 3 WHEN rate >= 40 THEN 4 ELSE 5 END AS wage_bucket_num,
  date_diff('day', created_at, starts_at)::BIGINT AS created_days_to_shift,
  CASE WHEN fixed = 1 THEN 'fixed' ELSE 'flexible' END AS pricing_type,
  CASE WHEN btype IS NOT NULL AND btype <> 5 THEN 'Hospitality' ELSE 'Light Industrial' END AS industry
FROM agg
