-- MD5 key of worker, shift, event and recorded time per log row.
SELECT id, md5(concat_ws('-', coalesce(worker_id::VARCHAR, ''), coalesce(shift_id::VARCHAR, ''),
  coalesce(event::VARCHAR, ''), coalesce(strftime(recorded_at, '%Y-%m-%d %H:%M:%S.%f'), ''))) AS surrogate_key
FROM worker_log
