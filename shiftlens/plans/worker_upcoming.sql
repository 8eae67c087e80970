-- Workers with a future shift; every upcoming counter is 0 as originally defined.
WITH flags AS (
  SELECT DISTINCT worker_id, shift_id FROM worker_log WHERE shift_id IS NOT NULL AND is_deleted = 0
)
SELECT DISTINCT DATE '2026-03-14' AS ds, f.worker_id AS id_worker_id,
  0::BIGINT AS rv_int_future_running_worker_assigneds, 0::BIGINT AS rv_int_future_running_worker_unassigneds,
  0::BIGINT AS rv_int_future_running_business_cancels, 0::BIGINT AS rv_int_future_running_auto_cancels,
  0::BIGINT AS rv_int_future_running_worker_cancels, 0::BIGINT AS rv_int_future_running_excuse_cancels,
  0::BIGINT AS rv_int_future_running_shift_leads
FROM flags f JOIN shifts s ON s.id = f.shift_id JOIN shift_groups g ON g.id = s.shift_group_id
WHERE g.starts_at > TIMESTAMP '2026-03-15 12:00:00'
