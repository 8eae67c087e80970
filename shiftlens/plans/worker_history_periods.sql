-- Worker history counters of every morning from 2025-02-01 to 2026-04-01, worked out day by
-- day, then put together to periods in which they stay the same.
WITH seen AS (
  SELECT l.worker_id, l.shift_id, starts_at, min(l.created_at) AS known_at,
         min(CASE WHEN event = 9 THEN l.created_at END) AS e9,
         min(CASE WHEN event = 10 THEN l.created_at END) AS e10,
         min(CASE WHEN event = 1 THEN l.created_at END) AS e1,
         min(CASE WHEN event = 15 THEN l.created_at END) AS e15,
         min(CASE WHEN event = 55 THEN l.created_at END) AS e55,
         min(CASE WHEN event = 43 THEN l.created_at END) AS e43,
         min(CASE WHEN event = 26 THEN l.created_at END) AS e26,
         min(CASE WHEN event = 56 THEN l.created_at END) AS e56,
         min(CASE WHEN event = 47 THEN l.created_at END) AS e47,
         min(CASE WHEN event = 48 THEN l.created_at END) AS e48,
         min(CASE WHEN event = 66 THEN l.created_at END) AS e66
  FROM worker_log l
  JOIN shifts s ON s.id = l.shift_id
  JOIN shift_groups g ON g.id = s.shift_group_id
  WHERE is_deleted = 0
  GROUP BY ALL
), mornings AS (
  SELECT CAST(generate_series AS TIMESTAMP) AS morning
  FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-04-01', INTERVAL 1 DAY)
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY morning, worker_id ORDER BY starts_at DESC, shift_id DESC) > 1 AS earlier
  FROM mornings JOIN seen ON known_at < morning AND starts_at < morning
), states AS (
  SELECT worker_id, CAST(morning AS DATE) AS day,
         [count(CASE WHEN earlier AND e9 < morning THEN 1 END),
          count(CASE WHEN earlier AND e10 < morning THEN 1 END),
          count(CASE WHEN earlier AND e1 < morning THEN 1 END),
          count(CASE WHEN earlier AND e15 < morning THEN 1 END),
          count(CASE WHEN earlier AND e55 < morning THEN 1 END),
          count(CASE WHEN earlier AND e43 < morning THEN 1 END),
          count(CASE WHEN earlier AND e26 < morning THEN 1 END),
          count(CASE WHEN earlier AND e56 < morning THEN 1 END),
          count(CASE WHEN earlier AND e47 < morning THEN 1 END),
          count(CASE WHEN earlier AND e48 < morning THEN 1 END),
          count(CASE WHEN earlier AND e66 < morning THEN 1 END)] AS n
  FROM placed GROUP BY worker_id, morning
), runs AS (
  SELECT *, sum(new) OVER (PARTITION BY worker_id ORDER BY day) AS run
  FROM (SELECT *, CASE WHEN lag(n) OVER w = n AND lag(day) OVER w = day - 1 THEN 0 ELSE 1 END AS new
        FROM states WINDOW w AS (PARTITION BY worker_id ORDER BY day))
)
SELECT worker_id AS id_worker_id, min(day) AS valid_from,
       CASE WHEN max(day) < DATE '2026-04-01' THEN max(day) + 1 END AS valid_to,
       n[1] AS rv_int_running_worker_assigneds,
       n[2] AS rv_int_running_worker_unassigneds,
       n[3] AS rv_int_running_business_cancels,
       n[4] AS rv_int_running_no_shows,
       n[5] AS rv_int_running_no_shows_corrected,
       n[6] AS rv_int_running_auto_cancels,
       n[7] AS rv_int_running_worker_cancels,
       n[8] AS rv_int_running_excuse_cancels,
       n[9] AS rv_int_running_minor_tardies,
       n[10] AS rv_int_running_major_tardies,
       n[11] AS rv_int_running_shift_leads
FROM runs GROUP BY worker_id, run, n
