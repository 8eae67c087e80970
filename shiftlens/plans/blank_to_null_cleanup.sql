-- Work experience with empty strings as NULL.
SELECT id, user_id, business_id, nullif(company_name, '') AS company_name, nullif(title, '') AS title,
  nullif(description, '') AS description, nullif(startmonth, '') AS startmonth, nullif(startyear, '') AS startyear,
  nullif(endmonth, '') AS endmonth, nullif(endyear, '') AS endyear, is_present, is_staffing_agency, is_deleted,
  date_created, date_modified
FROM work_experience
