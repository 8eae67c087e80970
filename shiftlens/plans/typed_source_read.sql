-- Row count of every source table.
SELECT 'regions' AS source_table, count(*)::BIGINT AS rows FROM regions
UNION ALL SELECT 'companies', count(*) FROM companies UNION ALL SELECT 'businesses', count(*) FROM businesses
UNION ALL SELECT 'gig_templates', count(*) FROM gig_templates UNION ALL SELECT 'shift_groups', count(*) FROM shift_groups
UNION ALL SELECT 'shifts', count(*) FROM shifts UNION ALL SELECT 'worker_log', count(*) FROM worker_log
UNION ALL SELECT 'workers', count(*) FROM workers UNION ALL SELECT 'level_log', count(*) FROM level_log
UNION ALL SELECT 'quiz_scores', count(*) FROM quiz_scores UNION ALL SELECT 'work_experience', count(*) FROM work_experience
UNION ALL SELECT 'app_events', count(*) FROM app_events
