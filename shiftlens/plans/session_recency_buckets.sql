-- Sessions started before 2026-03-15 summed per worker and disjoint age bucket.
WITH ev AS (
  SELECT *, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS wid
  FROM app_events
), s AS (
  SELECT wid AS worker_id, min(client_event_time) AS session_start,
    date_diff('second', min(client_event_time), max(client_event_time)) AS secs, count(event_type) AS n_types
  FROM ev WHERE session_id > 0 AND wid IS NOT NULL GROUP BY client_event_time::DATE, wid, session_id
), b AS (
  SELECT *, date_diff('day', session_start::DATE, DATE '2026-03-15') AS age FROM s
  WHERE session_start < TIMESTAMP '2026-03-15 00:00:00'
)
SELECT worker_id, CASE WHEN age <= 1 THEN 'b1' WHEN age <= 3 THEN 'b2' WHEN age <= 7 THEN 'b3'
                       WHEN age <= 30 THEN 'b4' ELSE 'b5' END AS bucket,
  count(*)::BIGINT AS sessions, sum(secs)::BIGINT AS seconds, sum(n_types)::BIGINT AS event_types
FROM b GROUP BY 1, 2
