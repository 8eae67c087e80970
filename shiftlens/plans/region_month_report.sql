-- Seats and billed amount per region and month of the group's start.
WITH placed AS (
  SELECT b.regionmapping_id AS region_id, CAST(date_trunc('month', g.starts_at) AS DATE) AS month,
         coalesce(s.is_cancelled = 1, false) AS cancelled,
         NOT coalesce(s.is_cancelled = 1, false) AND s.worker_id IS NOT NULL AS filled,
         coalesce((date_diff('minute', g.starts_at, g.ends_at) - coalesce(g.break_length, 0)) / 60.0
                  * s.business_rate_usd, 0) + coalesce(s.booking_fee_usd, 0) AS billed
  FROM shifts s
  JOIN shift_groups g ON g.id = s.shift_group_id
  LEFT JOIN gig_templates t ON t.id = s.gig_id
  LEFT JOIN businesses b ON b.id = t.business_id
)
SELECT region_id, month, count(*) AS requested, count(*) FILTER (cancelled) AS cancelled,
       count(*) FILTER (filled) AS filled,
       coalesce(100.0 * count(*) FILTER (filled) / nullif(count(*) FILTER (NOT cancelled), 0), 0) AS fill_pct,
       100.0 * count(*) FILTER (cancelled) / count(*) AS cancel_pct,
       CAST(coalesce(sum(billed) FILTER (filled), 0) AS DOUBLE) AS billed_usd
FROM placed
GROUP BY region_id, month
