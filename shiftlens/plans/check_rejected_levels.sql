-- Tier-log levels on the rejected list.
SELECT DISTINCT level FROM level_log WHERE level IN ('diamond', 'Gold', '')
