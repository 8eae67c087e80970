-- Event types by frequency, ties by name, with a 1-based rank.
SELECT event_type, count(*)::BIGINT AS n,
  (row_number() OVER (ORDER BY count(*) DESC, event_type))::INT AS rank
FROM app_events WHERE event_type IS NOT NULL GROUP BY event_type
