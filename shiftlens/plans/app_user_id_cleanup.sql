-- Every clickstream row with the integer worker id its user id text names.
SELECT event_id, user_id,
  CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS worker_id
FROM app_events
