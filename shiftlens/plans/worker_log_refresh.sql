-- Months of the worker log with their rows at two clocks. The log only grows between them,
-- so a month differs exactly when its number of rows does.
SELECT CAST(date_trunc('month', recorded_at) AS DATE) AS month,
       count(CASE WHEN created_at < TIMESTAMP '2026-02-15 12:00:00' THEN 1 END) AS rows_before,
       count(*) AS rows_after,
       rows_before <> rows_after AS reloaded
FROM worker_log
WHERE created_at < TIMESTAMP '2026-03-15 12:00:00'
GROUP BY 1
