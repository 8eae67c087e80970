-- Distinct log rows with the first reason that makes one invalid (NULL when valid).
SELECT d.*, CASE WHEN d.shift_id IS NULL THEN 'null_shift'
                 WHEN NOT EXISTS (SELECT 1 FROM shifts s WHERE s.id = d.shift_id) THEN 'unknown_shift'
                 WHEN d.event NOT IN (1, 5, 6, 9, 10, 15, 26, 43, 47, 48, 51, 52, 55, 56, 66) THEN 'unknown_code' END AS reason
FROM (SELECT DISTINCT * FROM worker_log) d
