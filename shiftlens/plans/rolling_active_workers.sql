-- Distinct active workers of each day, and of the 7 and 28 days that end with it.
WITH active AS (
  SELECT DISTINCT CAST(client_event_time AS DATE) AS day, TRY_CAST(trim(user_id, ' ') AS BIGINT) AS worker_id
  FROM app_events
  WHERE regexp_full_match(trim(user_id, ' '), '[0-9]+') AND TRY_CAST(trim(user_id, ' ') AS BIGINT) IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active
)
SELECT d.day,
       count(DISTINCT CASE WHEN a.day = d.day THEN worker_id END) AS active_1d,
       count(DISTINCT CASE WHEN a.day > d.day - 7 THEN worker_id END) AS active_7d,
       count(DISTINCT worker_id) AS active_28d
FROM days d LEFT JOIN active a ON a.day <= d.day AND a.day > d.day - 28
GROUP BY d.day
