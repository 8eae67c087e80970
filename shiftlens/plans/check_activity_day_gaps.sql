-- Clickstream days that do not follow the previous active day by exactly one day.
WITH d AS (SELECT DISTINCT client_event_time::DATE AS day FROM app_events),
p AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous_day FROM d)
SELECT day, previous_day FROM p WHERE previous_day IS NOT NULL AND day <> previous_day + 1
