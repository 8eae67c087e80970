-- Per shift group: local start in the business's zone and calendar fields.
WITH g AS (
  SELECT g.id AS shift_group_id, g.starts_at, timezone(b.place_timezone, g.starts_at AT TIME ZONE 'UTC') AS loc
  FROM shift_groups g LEFT JOIN gig_templates t ON t.id = g.gig_id LEFT JOIN businesses b ON b.id = t.business_id
)
SELECT shift_group_id, loc AS local_starts_at, dayofweek(loc)::INT AS local_day_of_week, hour(loc)::INT AS local_hour,
  dayofweek(starts_at)::INT AS day_of_week, hour(starts_at)::INT AS hour,
  CASE WHEN dayofweek(starts_at) IN (0, 6) THEN 1 ELSE 0 END AS weekend_gig,
  CASE WHEN hour(starts_at) > 18 THEN 1 ELSE 0 END AS night,
  date_trunc('week', starts_at)::DATE AS week_start, last_day(starts_at::DATE) AS month_last_day
FROM g
