-- Per worker and tier level (exact spelling): times reached, first and last time.
SELECT worker_id, level, count(*)::BIGINT AS n, min(created_at) AS first_at, max(created_at) AS last_at
FROM level_log WHERE level IN ('bronze', 'silver', 'gold', 'platinum')
GROUP BY worker_id, level
