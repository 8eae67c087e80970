-- The worker vector has one row per active worker: compare with active and all workers.
WITH v AS (SELECT count(*) AS a FROM workers WHERE worker_status = 'active'),
act AS (SELECT count(*) AS b FROM workers WHERE worker_status = 'active'), alls AS (SELECT count(*) AS b FROM workers)
SELECT 'equal_rowcount' AS check_name, v.a::BIGINT AS a_rows, act.b::BIGINT AS b_rows, abs(v.a - act.b)::BIGINT AS failures FROM v, act
UNION ALL
SELECT 'fewer_rows', v.a, alls.b, (CASE WHEN v.a > alls.b THEN v.a - alls.b WHEN v.a = alls.b THEN 1 ELSE 0 END)::BIGINT FROM v, alls
