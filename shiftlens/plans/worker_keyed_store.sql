-- Distinct ids that each worker has in four tables.
SELECT w.id AS worker_id, coalesce(l.n, 0) AS log_rows, coalesce(b.n, 0) AS bookings,
       coalesce(q.n, 0) AS quiz_attempts, coalesce(t.n, 0) AS tier_changes
FROM workers w
LEFT JOIN (SELECT worker_id, count(DISTINCT id) AS n FROM worker_log GROUP BY 1) l ON l.worker_id = w.id
LEFT JOIN (SELECT worker_id, count(DISTINCT id) AS n FROM bookings GROUP BY 1) b ON b.worker_id = w.id
LEFT JOIN (SELECT user_id, count(DISTINCT id) AS n FROM quiz_scores GROUP BY 1) q ON q.user_id = w.id
LEFT JOIN (SELECT worker_id, count(DISTINCT id) AS n FROM level_log GROUP BY 1) t ON t.worker_id = w.id
