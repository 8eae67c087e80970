-- Host, path and the id and ref parameters of every page URL, by plain string rules.
WITH u AS (
  SELECT event_id, page_url,
    replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', '') AS h,
    replace(replace(page_url, 'http://', ''), 'https://', '') AS p
  FROM app_events WHERE page_url IS NOT NULL
)
SELECT event_id, page_url,
  split_part(split_part(h, '/', 1), '?', 1) AS host,
  split_part(CASE WHEN strpos(p, '/') > 0 THEN substr(p, strpos(p, '/') + 1)
                  WHEN strpos(p, '?') > 0 THEN substr(p, strpos(p, '?'))
                  ELSE p END, '?', 1) AS path,
  nullif(split_part(CASE WHEN strpos(page_url, 'id=') > 0 THEN substr(page_url, strpos(page_url, 'id=') + 3) ELSE '' END, '&', 1), '') AS param_id,
  nullif(split_part(CASE WHEN strpos(page_url, 'ref=') > 0 THEN substr(page_url, strpos(page_url, 'ref=') + 4) ELSE '' END, '&', 1), '') AS param_ref
FROM u
