-- Not-empty and not-constant checks of each worker history counter.
WITH h AS (
WITH flags AS (
  SELECT worker_id, shift_id,
         max(CASE WHEN event = 9 THEN 1 ELSE 0 END) AS f9,
         max(CASE WHEN event = 10 THEN 1 ELSE 0 END) AS f10,
         max(CASE WHEN event = 1 THEN 1 ELSE 0 END) AS f1,
         max(CASE WHEN event = 15 THEN 1 ELSE 0 END) AS f15,
         max(CASE WHEN event = 55 THEN 1 ELSE 0 END) AS f55,
         max(CASE WHEN event = 43 THEN 1 ELSE 0 END) AS f43,
         max(CASE WHEN event = 26 THEN 1 ELSE 0 END) AS f26,
         max(CASE WHEN event = 56 THEN 1 ELSE 0 END) AS f56,
         max(CASE WHEN event = 47 THEN 1 ELSE 0 END) AS f47,
         max(CASE WHEN event = 48 THEN 1 ELSE 0 END) AS f48,
         max(CASE WHEN event = 66 THEN 1 ELSE 0 END) AS f66
  FROM worker_log
  WHERE shift_id IS NOT NULL AND is_deleted = 0
  GROUP BY worker_id, shift_id
), placed AS (
  SELECT f.*, g.starts_at AS start,
         row_number() OVER (PARTITION BY f.worker_id ORDER BY g.starts_at DESC, f.shift_id DESC) AS rn
  FROM flags f
  JOIN shifts s ON s.id = f.shift_id
  JOIN shift_groups g ON g.id = s.shift_group_id
  WHERE g.starts_at < TIMESTAMP '2026-03-15 12:00:00'
)
SELECT DATE '2026-03-14' AS ds, worker_id AS id_worker_id,
       CAST(sum(CASE WHEN rn > 1 THEN f9 ELSE 0 END) AS BIGINT) AS rv_int_running_worker_assigneds,
       CAST(sum(CASE WHEN rn > 1 THEN f10 ELSE 0 END) AS BIGINT) AS rv_int_running_worker_unassigneds,
       CAST(sum(CASE WHEN rn > 1 THEN f1 ELSE 0 END) AS BIGINT) AS rv_int_running_business_cancels,
       CAST(sum(CASE WHEN rn > 1 THEN f15 ELSE 0 END) AS BIGINT) AS rv_int_running_no_shows,
       CAST(sum(CASE WHEN rn > 1 THEN f55 ELSE 0 END) AS BIGINT) AS rv_int_running_no_shows_corrected,
       CAST(sum(CASE WHEN rn > 1 THEN f43 ELSE 0 END) AS BIGINT) AS rv_int_running_auto_cancels,
       CAST(sum(CASE WHEN rn > 1 THEN f26 ELSE 0 END) AS BIGINT) AS rv_int_running_worker_cancels,
       CAST(sum(CASE WHEN rn > 1 THEN f56 ELSE 0 END) AS BIGINT) AS rv_int_running_excuse_cancels,
       CAST(sum(CASE WHEN rn > 1 THEN f47 ELSE 0 END) AS BIGINT) AS rv_int_running_minor_tardies,
       CAST(sum(CASE WHEN rn > 1 THEN f48 ELSE 0 END) AS BIGINT) AS rv_int_running_major_tardies,
       CAST(sum(CASE WHEN rn > 1 THEN f66 ELSE 0 END) AS BIGINT) AS rv_int_running_shift_leads
FROM placed
GROUP BY worker_id

)
SELECT 'rv_int_running_worker_assigneds' AS column_name, 'at_least_one' AS check_name, (count(rv_int_running_worker_assigneds) = 0)::BIGINT AS failures FROM h
UNION ALL SELECT 'rv_int_running_worker_assigneds', 'not_constant', (count(DISTINCT rv_int_running_worker_assigneds) = 1)::BIGINT FROM h
UNION ALL
SELECT 'rv_int_running_worker_unassigneds' AS column_name, 'at_least_one' AS check_name, (count(rv_int_running_worker_unassigneds) = 0)::BIGINT AS failures FROM h
UNION ALL SELECT 'rv_int_running_worker_unassigneds', 'not_constant', (count(DISTINCT rv_int_running_worker_unassigneds) = 1)::BIGINT FROM h
UNION ALL
SELECT 'rv_int_running_business_cancels' AS column_name, 'at_least_one' AS check_name, (count(rv_int_running_business_cancels) = 0)::BIGINT AS failures FROM h
UNION ALL SELECT 'rv_int_running_business_cancels', 'not_constant', (count(DISTINCT rv_int_running_business_cancels) = 1)::BIGINT FROM h
UNION ALL
SELECT 'rv_int_running_no_shows' AS column_name, 'at_least_one' AS check_name, (count(rv_int_running_no_shows) = 0)::BIGINT AS failures FROM h
UNION ALL SELECT 'rv_int_running_no_shows', 'not_constant', (count(DISTINCT rv_int_running_no_shows) = 1)::BIGINT FROM h
UNION ALL
SELECT 'rv_int_running_no_shows_corrected' AS column_name, 'at_least_one' AS check_name, (count(rv_int_running_no_shows_corrected) = 0)::BIGINT AS failures FROM h
UNION ALL SELECT 'rv_int_running_no_shows_corrected', 'not_constant', (count(DISTINCT rv_int_running_no_shows_corrected) = 1)::BIGINT FROM h
UNION ALL
SELECT 'rv_int_running_auto_cancels' AS column_name, 'at_least_one' AS check_name, (count(rv_int_running_auto_cancels) = 0)::BIGINT AS failures FROM h
UNION ALL SELECT 'rv_int_running_auto_cancels', 'not_constant', (count(DISTINCT rv_int_running_auto_cancels) = 1)::BIGINT FROM h
UNION ALL
SELECT 'rv_int_running_worker_cancels' AS column_name, 'at_least_one' AS check_name, (count(rv_int_running_worker_cancels) = 0)::BIGINT AS failures FROM h
UNION ALL SELECT 'rv_int_running_worker_cancels', 'not_constant', (count(DISTINCT rv_int_running_worker_cancels) = 1)::BIGINT FROM h
UNION ALL
SELECT 'rv_int_running_excuse_cancels' AS column_name, 'at_least_one' AS check_name, (count(rv_int_running_excuse_cancels) = 0)::BIGINT AS failures FROM h
UNION ALL SELECT 'rv_int_running_excuse_cancels', 'not_constant', (count(DISTINCT rv_int_running_excuse_cancels) = 1)::BIGINT FROM h
UNION ALL
SELECT 'rv_int_running_minor_tardies' AS column_name, 'at_least_one' AS check_name, (count(rv_int_running_minor_tardies) = 0)::BIGINT AS failures FROM h
UNION ALL SELECT 'rv_int_running_minor_tardies', 'not_constant', (count(DISTINCT rv_int_running_minor_tardies) = 1)::BIGINT FROM h
UNION ALL
SELECT 'rv_int_running_major_tardies' AS column_name, 'at_least_one' AS check_name, (count(rv_int_running_major_tardies) = 0)::BIGINT AS failures FROM h
UNION ALL SELECT 'rv_int_running_major_tardies', 'not_constant', (count(DISTINCT rv_int_running_major_tardies) = 1)::BIGINT FROM h
UNION ALL
SELECT 'rv_int_running_shift_leads' AS column_name, 'at_least_one' AS check_name, (count(rv_int_running_shift_leads) = 0)::BIGINT AS failures FROM h
UNION ALL SELECT 'rv_int_running_shift_leads', 'not_constant', (count(DISTINCT rv_int_running_shift_leads) = 1)::BIGINT FROM h
