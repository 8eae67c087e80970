-- Per worker, session measures of the 31 days before 2026-03-15 in five disjoint
-- recency buckets.
WITH ev AS (
  SELECT *, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS wid
  FROM app_events
  WHERE client_event_time > TIMESTAMP '2026-02-12 00:00:00' AND client_event_time < TIMESTAMP '2026-03-15 00:00:00'
), s AS (
  SELECT wid, date_diff('day', min(client_event_time)::DATE, DATE '2026-03-15') AS d,
    date_diff('second', min(client_event_time), max(client_event_time)) AS secs,
    count(event_type) AS n_types, count(DISTINCT event_type) AS n_utypes, count(DISTINCT event_id) AS n_uids
  FROM ev WHERE session_id > 0 AND wid IS NOT NULL
  GROUP BY client_event_time::DATE, wid, session_id
)
SELECT DATE '2026-03-14' AS ds, wid AS id_worker_id,
  coalesce(sum(CASE WHEN d <= 1 THEN 1 END), 0)::BIGINT AS rv_int_lte_1_day_num_sessions,
  coalesce(sum(CASE WHEN d > 1 AND d <= 3 THEN 1 END), 0)::BIGINT AS rv_int_lte_3_day_num_sessions,
  coalesce(sum(CASE WHEN d > 3 AND d <= 7 THEN 1 END), 0)::BIGINT AS rv_int_lte_7_day_num_sessions,
  coalesce(sum(CASE WHEN d > 7 AND d <= 30 THEN 1 END), 0)::BIGINT AS rv_int_lte_30_day_num_sessions,
  coalesce(sum(CASE WHEN d > 30 THEN 1 END), 0)::BIGINT AS rv_int_gt_30_day_num_sessions,
  coalesce(sum(CASE WHEN d <= 1 THEN secs END), 0)::BIGINT AS rv_int_lte_1_day_session_length_seconds,
  coalesce(sum(CASE WHEN d > 1 AND d <= 3 THEN secs END), 0)::BIGINT AS rv_int_lte_3_day_session_length_seconds,
  coalesce(sum(CASE WHEN d > 3 AND d <= 7 THEN secs END), 0)::BIGINT AS rv_int_lte_7_day_session_length_seconds,
  coalesce(sum(CASE WHEN d > 7 AND d <= 30 THEN secs END), 0)::BIGINT AS rv_int_lte_30_day_session_length_seconds,
  coalesce(sum(CASE WHEN d > 30 THEN secs END), 0)::BIGINT AS rv_int_gt_30_day_session_length_seconds,
  coalesce(sum(CASE WHEN d <= 1 THEN n_types END), 0)::BIGINT AS rv_int_lte_1_day_num_event_types,
  coalesce(sum(CASE WHEN d > 1 AND d <= 3 THEN n_types END), 0)::BIGINT AS rv_int_lte_3_day_num_event_types,
  coalesce(sum(CASE WHEN d > 3 AND d <= 7 THEN n_types END), 0)::BIGINT AS rv_int_lte_7_day_num_event_types,
  coalesce(sum(CASE WHEN d > 7 AND d <= 30 THEN n_types END), 0)::BIGINT AS rv_int_lte_30_day_num_event_types,
  coalesce(sum(CASE WHEN d > 30 THEN n_types END), 0)::BIGINT AS rv_int_gt_30_day_num_event_types,
  coalesce(sum(CASE WHEN d <= 1 THEN n_utypes END), 0)::BIGINT AS rv_int_lte_1_day_num_unique_event_types,
  coalesce(sum(CASE WHEN d > 1 AND d <= 3 THEN n_utypes END), 0)::BIGINT AS rv_int_lte_3_day_num_unique_event_types,
  coalesce(sum(CASE WHEN d > 3 AND d <= 7 THEN n_utypes END), 0)::BIGINT AS rv_int_lte_7_day_num_unique_event_types,
  coalesce(sum(CASE WHEN d > 7 AND d <= 30 THEN n_utypes END), 0)::BIGINT AS rv_int_lte_30_day_num_unique_event_types,
  coalesce(sum(CASE WHEN d > 30 THEN n_utypes END), 0)::BIGINT AS rv_int_gt_30_day_num_unique_event_types,
  coalesce(sum(CASE WHEN d <= 1 THEN n_uids END), 0)::BIGINT AS rv_int_lte_1_day_num_unique_event_id,
  coalesce(sum(CASE WHEN d > 1 AND d <= 3 THEN n_uids END), 0)::BIGINT AS rv_int_lte_3_day_num_unique_event_id,
  coalesce(sum(CASE WHEN d > 3 AND d <= 7 THEN n_uids END), 0)::BIGINT AS rv_int_lte_7_day_num_unique_event_id,
  coalesce(sum(CASE WHEN d > 7 AND d <= 30 THEN n_uids END), 0)::BIGINT AS rv_int_lte_30_day_num_unique_event_id,
  coalesce(sum(CASE WHEN d > 30 THEN n_uids END), 0)::BIGINT AS rv_int_gt_30_day_num_unique_event_id
FROM s GROUP BY wid
