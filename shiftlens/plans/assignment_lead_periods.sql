-- Calendar boundaries from each assignment's recorded time to its shift start.
SELECT l.id, l.shift_id,
  date_diff('minute', l.recorded_at, g.starts_at)::BIGINT AS minutes,
  date_diff('hour', l.recorded_at, g.starts_at)::BIGINT AS hours,
  date_diff('day', l.recorded_at, g.starts_at)::BIGINT AS days,
  (floor((date_diff('day', DATE '1970-01-01', g.starts_at::DATE) + 4) / 7)
   - floor((date_diff('day', DATE '1970-01-01', l.recorded_at::DATE) + 4) / 7))::BIGINT AS weeks,
  ((year(g.starts_at) * 12 + month(g.starts_at)) - (year(l.recorded_at) * 12 + month(l.recorded_at)))::BIGINT AS months
FROM worker_log l JOIN shifts s ON s.id = l.shift_id JOIN shift_groups g ON g.id = s.shift_group_id
WHERE l.event = 9
