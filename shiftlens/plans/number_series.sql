-- 1 to the largest number of shifts in one group.
SELECT unnest(range(1, (SELECT max(n) FROM (SELECT count(*) AS n FROM shifts GROUP BY shift_group_id)) + 1))::BIGINT AS generated_number
