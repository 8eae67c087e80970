-- One row per worker and shift of undeleted log rows naming a shift: a flag per
-- known event code and the latest (earliest for shift leads) recorded time.
SELECT worker_id, shift_id,
  max(CASE WHEN event = 1 THEN 1 ELSE 0 END)::INT AS b_is_business_cancel,
  max(CASE WHEN event = 5 THEN 1 ELSE 0 END)::INT AS b_is_rated_by_worker,
  max(CASE WHEN event = 6 THEN 1 ELSE 0 END)::INT AS b_is_rated_by_business,
  max(CASE WHEN event = 9 THEN 1 ELSE 0 END)::INT AS b_is_worker_assigned,
  max(CASE WHEN event = 10 THEN 1 ELSE 0 END)::INT AS b_is_worker_unassigned,
  max(CASE WHEN event = 15 THEN 1 ELSE 0 END)::INT AS b_is_no_show,
  max(CASE WHEN event = 55 THEN 1 ELSE 0 END)::INT AS b_is_no_show_corrected,
  max(CASE WHEN event = 26 THEN 1 ELSE 0 END)::INT AS b_is_worker_cancel,
  max(CASE WHEN event = 43 THEN 1 ELSE 0 END)::INT AS b_is_auto_cancel,
  max(CASE WHEN event = 56 THEN 1 ELSE 0 END)::INT AS b_is_excuse_cancel,
  max(CASE WHEN event = 47 THEN 1 ELSE 0 END)::INT AS b_is_minor_tardy,
  max(CASE WHEN event = 48 THEN 1 ELSE 0 END)::INT AS b_is_major_tardy,
  max(CASE WHEN event = 51 THEN 1 ELSE 0 END)::INT AS b_is_event_hold_released,
  max(CASE WHEN event = 52 THEN 1 ELSE 0 END)::INT AS b_is_event_hold_active,
  max(CASE WHEN event = 66 THEN 1 ELSE 0 END)::INT AS b_is_shift_lead,
  max(CASE WHEN event = 9 THEN recorded_at END) AS ts_worker_assigned_at,
  max(CASE WHEN event = 10 THEN recorded_at END) AS ts_worker_unassigned_at,
  max(CASE WHEN event = 15 THEN recorded_at END) AS ts_no_show_at,
  max(CASE WHEN event = 55 THEN recorded_at END) AS ts_no_show_corrected_at,
  max(CASE WHEN event = 26 THEN recorded_at END) AS ts_worker_cancel_at,
  max(CASE WHEN event = 43 THEN recorded_at END) AS ts_auto_cancel_at,
  max(CASE WHEN event = 56 THEN recorded_at END) AS ts_excuse_cancel_at,
  min(CASE WHEN event = 66 THEN recorded_at END) AS ts_shift_lead_at
FROM worker_log
WHERE shift_id IS NOT NULL AND is_deleted = 0
GROUP BY worker_id, shift_id
