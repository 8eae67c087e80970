-- Rows of the source tables that break a rule, by rule.
WITH found AS (
  SELECT 'log_on_time' AS rule_name, 'worker_log' AS table_name, count(*) AS n_rows,
         count(CASE WHEN created_at > recorded_at + INTERVAL 24 HOUR THEN 1 END) AS failures FROM worker_log
  UNION ALL SELECT 'shift_ends_last', 'shifts', count(*), count(CASE WHEN actual_ends_at < actual_starts_at THEN 1 END) FROM shifts
  UNION ALL SELECT 'cancel_after_booking', 'bookings', count(*), count(CASE WHEN cancelled_at < booked_at THEN 1 END) FROM bookings
  UNION ALL SELECT 'login_after_signup', 'workers', count(*), count(CASE WHEN last_login < date_created THEN 1 END) FROM workers
  UNION ALL SELECT 'edit_after_entry', 'work_experience', count(*), count(CASE WHEN date_modified < date_created THEN 1 END)
  FROM work_experience
  UNION ALL SELECT 'event_on_time', 'app_events', count(*),
         count(CASE WHEN server_received_at > client_event_time + INTERVAL 24 HOUR THEN 1 END) FROM app_events
)
SELECT *, CASE WHEN n_rows > 0 THEN 100.0 * failures / n_rows ELSE 0 END AS failed_pct, failures = 0 AS passed FROM found
