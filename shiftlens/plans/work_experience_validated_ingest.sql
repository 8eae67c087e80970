-- Self-reported jobs with typed months and years, and the first column whose text does not convert.
WITH trimmed AS (
  SELECT *, nullif(trim(startmonth, ' '), '') AS sm, nullif(trim(startyear, ' '), '') AS sy,
         nullif(trim(endmonth, ' '), '') AS em, nullif(trim(endyear, ' '), '') AS ey
  FROM work_experience
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(sm, '0*([1-9]|1[0-2])') THEN TRY_CAST(sm AS INT) END AS start_month,
         CASE WHEN regexp_full_match(sy, '[0-9]{4}') THEN TRY_CAST(sy AS INT) END AS start_year,
         CASE WHEN regexp_full_match(em, '0*([1-9]|1[0-2])') THEN TRY_CAST(em AS INT) END AS end_month,
         CASE WHEN regexp_full_match(ey, '[0-9]{4}') THEN TRY_CAST(ey AS INT) END AS end_year
  FROM trimmed
)
SELECT id, user_id, business_id, company_name, title, description, start_month, start_year, end_month, end_year,
       CASE is_present WHEN 1 THEN 'true' WHEN 0 THEN 'false' END AS is_present,
       CASE is_staffing_agency WHEN 1 THEN 'true' WHEN 0 THEN 'false' END AS is_staffing_agency,
       CASE is_deleted WHEN 1 THEN 'true' WHEN 0 THEN 'false' END AS is_deleted,
       date_created, date_modified,
       CASE WHEN sm IS NOT NULL AND start_month IS NULL THEN 'startmonth'
            WHEN sy IS NOT NULL AND start_year IS NULL THEN 'startyear'
            WHEN em IS NOT NULL AND end_month IS NULL THEN 'endmonth'
            WHEN ey IS NOT NULL AND end_year IS NULL THEN 'endyear' END AS reason
FROM typed
