-- Event codes outside the fifteen known ones, with their row count.
SELECT event::INT AS event, count(*)::BIGINT AS n_rows FROM worker_log
WHERE event NOT IN (1, 5, 6, 9, 10, 15, 26, 43, 47, 48, 51, 52, 55, 56, 66) GROUP BY event
