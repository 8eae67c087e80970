-- Shifts per equal-width bucket of the applicant rate over [10, 50) in 8 buckets.
SELECT CASE WHEN applicant_rate_usd < 10 THEN 0 WHEN applicant_rate_usd >= 50 THEN 9
            ELSE floor((applicant_rate_usd - 10) * 8 / 40)::INT + 1 END::INT AS bucket,
  count(*)::BIGINT AS n_shifts
FROM shifts WHERE applicant_rate_usd IS NOT NULL GROUP BY 1
