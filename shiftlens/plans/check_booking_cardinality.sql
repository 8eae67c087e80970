-- (shift, n) pairs found on one side only: assigned workers in the log vs filled shifts.
WITH a AS (SELECT shift_id, count(DISTINCT worker_id)::BIGINT AS n FROM worker_log WHERE event = 9 AND is_deleted = 0 GROUP BY shift_id),
b AS (SELECT id AS shift_id, 1::BIGINT AS n FROM shifts WHERE worker_id IS NOT NULL)
SELECT 'log' AS which_side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'shifts' AS which_side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
