-- Per shift group with shifts: groups of the same region, position and Monday
-- week created strictly earlier, their mean rate and their total seats.
WITH attrs AS (
  SELECT g.id AS shift_group_id, r.displayname AS region, t.position_fk_id AS position,
    date_trunc('week', g.starts_at) AS week, n.requested, g.created_at, g.booking_applicant_rate_usd AS rate
  FROM shift_groups g JOIN (SELECT shift_group_id, count(*) AS requested FROM shifts GROUP BY 1) n ON n.shift_group_id = g.id
  LEFT JOIN gig_templates t ON t.id = g.gig_id LEFT JOIN businesses b ON b.id = t.business_id
  LEFT JOIN regions r ON r.id = b.regionmapping_id
)
SELECT a.shift_group_id, count(p.shift_group_id)::BIGINT AS mp_shift_groups, avg(p.rate) AS mp_avg_wage,
  sum(p.requested)::BIGINT AS mp_total_requested
FROM attrs a LEFT JOIN attrs p ON p.region = a.region AND p.position = a.position AND p.week = a.week
  AND p.created_at < a.created_at
GROUP BY a.shift_group_id
