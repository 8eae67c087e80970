-- Every day from the first to the last log day with the rows created that day.
WITH d AS (SELECT created_at::DATE AS day, count(*) AS n FROM worker_log GROUP BY 1),
s AS (SELECT unnest(range(min(day), max(day) + 1, INTERVAL 1 DAY))::DATE AS date_day FROM d)
SELECT s.date_day, coalesce(d.n, 0)::BIGINT AS n_rows FROM s LEFT JOIN d ON d.day = s.date_day
