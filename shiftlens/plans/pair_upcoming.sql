-- Worker-business pairs with a future shift (a missing business is its own pair);
-- both upcoming counters are 0 as originally defined.
WITH flags AS (
  SELECT DISTINCT worker_id, shift_id FROM worker_log WHERE shift_id IS NOT NULL AND is_deleted = 0
)
SELECT DATE '2026-03-14' AS ds, f.worker_id AS id_worker_id, b.id AS id_business_id,
  coalesce(max(b.region), -1)::INT AS mc_business_region,
  0::BIGINT AS rv_int_future_running_assigneds_with_business,
  0::BIGINT AS rv_int_future_running_unassigneds_with_business
FROM flags f JOIN shifts s ON s.id = f.shift_id JOIN shift_groups g ON g.id = s.shift_group_id
LEFT JOIN gig_templates t ON t.id = s.gig_id LEFT JOIN businesses b ON b.id = t.business_id
WHERE g.starts_at > TIMESTAMP '2026-03-15 12:00:00'
GROUP BY f.worker_id, b.id
