-- Per day, worker and session over the whole clickstream.
WITH ev AS (
  SELECT *, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS wid
  FROM app_events
)
SELECT client_event_time::DATE AS event_day, wid AS worker_id, session_id,
  min(client_event_time) AS session_start, max(client_event_time) AS session_end,
  date_diff('second', min(client_event_time), max(client_event_time))::BIGINT AS session_length_seconds,
  count(event_type)::BIGINT AS num_event_types, count(event_id)::BIGINT AS num_event_ids,
  count(DISTINCT event_type)::BIGINT AS num_unique_event_types, count(DISTINCT event_id)::BIGINT AS num_unique_event_id
FROM ev WHERE session_id > 0 AND wid IS NOT NULL
GROUP BY 1, 2, 3
