-- Log ids on more than one row.
SELECT id, count(*)::BIGINT AS n_rows FROM worker_log WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
