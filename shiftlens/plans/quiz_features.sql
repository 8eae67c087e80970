-- Quiz attempts with a quiz id made before 2026-03-15, per worker.
SELECT DATE '2026-03-14' AS ds, user_id AS id_worker_id,
  avg(CASE WHEN has_passed = 1 THEN score END) AS rv_float_avg_pass_quiz_score,
  count(DISTINCT quiz_config_id)::BIGINT AS rv_int_num_unique_quizes,
  count(has_passed)::BIGINT AS rv_int_total_quiz_attempts,
  sum(has_passed)::BIGINT AS rv_int_total_quizes_passed,
  date_diff('day', min(created_at)::DATE, DATE '2026-03-15')::INT AS rv_int_num_days_from_earliest_attempt,
  date_diff('day', max(created_at)::DATE, DATE '2026-03-15')::INT AS rv_int_num_days_from_latest_attempt,
  min(created_at) AS ts_earliest_quiz_attempt, max(created_at) AS ts_latest_quiz_attempt
FROM quiz_scores
WHERE quiz_config_id IS NOT NULL AND created_at < TIMESTAMP '2026-03-15 00:00:00'
GROUP BY user_id
