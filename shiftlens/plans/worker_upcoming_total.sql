-- Counts of future shifts (start after 2026-03-15 12:00:00) per worker with each outcome.
WITH flags AS (
  SELECT worker_id, shift_id,
         max(CASE WHEN event = 9 THEN 1 ELSE 0 END) AS f9, max(CASE WHEN event = 10 THEN 1 ELSE 0 END) AS f10,
         max(CASE WHEN event = 1 THEN 1 ELSE 0 END) AS f1, max(CASE WHEN event = 43 THEN 1 ELSE 0 END) AS f43,
         max(CASE WHEN event = 26 THEN 1 ELSE 0 END) AS f26, max(CASE WHEN event = 56 THEN 1 ELSE 0 END) AS f56,
         max(CASE WHEN event = 66 THEN 1 ELSE 0 END) AS f66
  FROM worker_log WHERE shift_id IS NOT NULL AND is_deleted = 0 GROUP BY worker_id, shift_id
), placed AS (
  SELECT f.* FROM flags f JOIN shifts s ON s.id = f.shift_id JOIN shift_groups g ON g.id = s.shift_group_id
  WHERE g.starts_at > TIMESTAMP '2026-03-15 12:00:00'
)
SELECT DATE '2026-03-14' AS ds, worker_id AS id_worker_id,
  sum(f9)::BIGINT AS rv_int_future_running_worker_assigneds, sum(f10)::BIGINT AS rv_int_future_running_worker_unassigneds,
  sum(f1)::BIGINT AS rv_int_future_running_business_cancels, sum(f43)::BIGINT AS rv_int_future_running_auto_cancels,
  sum(f26)::BIGINT AS rv_int_future_running_worker_cancels, sum(f56)::BIGINT AS rv_int_future_running_excuse_cancels,
  sum(f66)::BIGINT AS rv_int_future_running_shift_leads
FROM placed GROUP BY worker_id
