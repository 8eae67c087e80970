-- Profile flags with defaults, days since activity and tier milestones per
-- worker with a status, at 2026-03-15.
WITH tiers AS (
  SELECT worker_id,
    count(*) FILTER (WHERE level = 'gold') AS n_gold,
    max(created_at) FILTER (WHERE level = 'gold') AS latest_gold,
    min(created_at) FILTER (WHERE level = 'gold') AS oldest_gold,
    count(*) FILTER (WHERE level = 'silver') AS n_silver,
    max(created_at) FILTER (WHERE level = 'silver') AS latest_silver,
    min(created_at) FILTER (WHERE level = 'silver') AS oldest_silver,
    count(*) FILTER (WHERE level = 'bronze') AS n_bronze,
    max(created_at) FILTER (WHERE level = 'bronze') AS latest_bronze,
    min(created_at) FILTER (WHERE level = 'bronze') AS oldest_bronze,
    count(*) FILTER (WHERE level = 'platinum') AS n_platinum,
    max(created_at) FILTER (WHERE level = 'platinum') AS latest_platinum,
    min(created_at) FILTER (WHERE level = 'platinum') AS oldest_platinum
  FROM level_log GROUP BY worker_id
)
SELECT DATE '2026-03-14' AS ds, w.id AS id_worker_id, w.worker_status AS mc_worker_status,
  coalesce(w.is_email_verified, 0)::INT AS b_is_email_verified,
  coalesce(w.is_phonenum_verified, 0)::INT AS b_is_phonenum_verified,
  coalesce(w.is_unsubscribe, 0)::INT AS b_is_unsubscribe,
  coalesce(w.has_resume, 0)::INT AS b_has_resume,
  coalesce(w.is_device, 0)::INT AS b_is_device,
  coalesce(w.is_partial, 0)::INT AS b_is_partial,
  coalesce(w.is_unsubscribe_introductions, 0)::INT AS b_is_unsubscribe_introductions,
  coalesce(w.is_unsubscribe_looking, 0)::INT AS b_is_unsubscribe_looking,
  coalesce(w.is_reference_signup, 0)::INT AS b_is_reference_signup,
  coalesce(w.can_carpool, 0)::INT AS b_can_carpool,
  coalesce(w.has_vehicle, 0)::INT AS b_has_vehicle,
  coalesce(w.has_driving_license, 0)::INT AS b_has_driving_license,
  coalesce(w.is_video_approved, 0)::INT AS b_is_video_approved,
  coalesce(w.has_limited_gig_access, 0)::INT AS b_has_limited_gig_access,
  coalesce(w.has_followed_region_onboarding, 0)::INT AS b_has_followed_region_onboarding,
  coalesce(w.has_work_experience, 0)::INT AS b_has_work_experience,
  w.motor_vehicle_check_status::INT AS b_motor_vehicle_check_status,
  coalesce(w.w2_eligible, 0)::INT AS b_w2_eligible,
  coalesce(w.background_check_status, 0)::INT AS mc_background_check_status,
  coalesce(w.w2_status, 0)::INT AS mc_w2_status,
  coalesce(w.applicant_app_os, 'UNKNOWN') AS mc_applicant_app_os,
  greatest(date_diff('day', coalesce(w.last_active, w.last_login, w.date_created)::DATE, DATE '2026-03-15'), 0)::INT AS rv_int_days_from_last_active,
  greatest(date_diff('day', coalesce(w.last_login, w.date_created)::DATE, DATE '2026-03-15'), 0)::INT AS rv_int_days_from_last_login,
  greatest(date_diff('day', coalesce(w.date_modified, w.date_created)::DATE, DATE '2026-03-15'), 0)::INT AS rv_int_days_from_last_modified,
  w.like_count AS rv_int_like_count, w.noshow_count AS rv_int_noshow_count, w.unlike_count AS rv_int_unlike_count,
  coalesce(t.n_gold, 0)::BIGINT AS rv_int_count_gold_level,
  coalesce(t.n_silver, 0)::BIGINT AS rv_int_count_silver_level,
  coalesce(t.n_bronze, 0)::BIGINT AS rv_int_count_bronze_level,
  coalesce(t.n_platinum, 0)::BIGINT AS rv_int_count_platinum_level,
  w.last_active AS ts_last_active, w.last_login AS ts_last_login,
  t.latest_gold AS ts_latest_date_gold_achieved, t.oldest_gold AS ts_oldest_date_gold_achieved,
  t.latest_silver AS ts_latest_date_silver_achieved, t.oldest_silver AS ts_oldest_date_silver_achieved,
  t.latest_bronze AS ts_latest_date_bronze_achieved, t.oldest_bronze AS ts_oldest_date_bronze_achieved,
  t.latest_platinum AS ts_latest_date_platinum_achieved, t.oldest_platinum AS ts_oldest_date_platinum_achieved
FROM workers w LEFT JOIN tiers t ON t.worker_id = w.id
WHERE w.worker_status IS NOT NULL
