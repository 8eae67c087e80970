-- Self-reported jobs per worker at 2026-03-15: counts and months of current,
-- past, staffing-agency and other jobs.
WITH parsed AS (
  SELECT *,
    CASE WHEN lpad(coalesce(startmonth, '1'), 2, '0') SIMILAR TO '(0[1-9]|1[0-2])' AND startyear SIMILAR TO '[0-9]{4}'
         THEN make_date(startyear::INT, lpad(coalesce(startmonth, '1'), 2, '0')::INT, 1) END AS start_d,
    CASE WHEN lpad(coalesce(endmonth, '1'), 2, '0') SIMILAR TO '(0[1-9]|1[0-2])' AND endyear SIMILAR TO '[0-9]{4}'
         THEN make_date(endyear::INT, lpad(coalesce(endmonth, '1'), 2, '0')::INT, 1) END AS end_d
  FROM work_experience
), kept AS (
  SELECT DISTINCT user_id, is_present, business_id, is_staffing_agency, startmonth, startyear, endmonth, endyear,
    CASE WHEN is_present = 1 THEN date_diff('month', start_d, date_modified::DATE)
         WHEN is_present = 0 THEN date_diff('month', start_d, end_d) END AS months,
    date_created, date_modified
  FROM parsed
  WHERE is_deleted = 0 AND start_d IS NOT NULL AND end_d IS NOT NULL
    AND date_modified < TIMESTAMP '2026-03-15 00:00:00' AND end_d < DATE '2026-03-15'
)
SELECT DATE '2026-03-14' AS ds, user_id AS id_worker_id,
  count(*) FILTER (WHERE is_present = 1)::BIGINT AS rv_int_num_unique_current_exps,
  count(*) FILTER (WHERE is_present = 0)::BIGINT AS rv_int_num_unique_past_exps,
  count(*) FILTER (WHERE is_staffing_agency = 1)::BIGINT AS rv_int_num_unique_staffing_agency_exps,
  count(*) FILTER (WHERE is_staffing_agency = 0)::BIGINT AS rv_int_num_unique_non_staffing_agency_exps,
  coalesce(sum(months) FILTER (WHERE is_present = 1), 0)::BIGINT AS rv_int_current_exp_months,
  coalesce(sum(months) FILTER (WHERE is_present = 0), 0)::BIGINT AS rv_int_past_exp_months,
  coalesce(sum(months) FILTER (WHERE is_staffing_agency = 1), 0)::BIGINT AS rv_int_staffing_agency_exp,
  coalesce(sum(months) FILTER (WHERE is_staffing_agency = 0), 0)::BIGINT AS rv_int_non_staffing_agency_exp
FROM kept WHERE months > 0
GROUP BY user_id
