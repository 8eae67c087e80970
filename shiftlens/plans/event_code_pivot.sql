-- Per worker: undeleted log rows per known event code.
SELECT worker_id,
  count(*) FILTER (WHERE event = 1)::BIGINT AS event_1,
  count(*) FILTER (WHERE event = 5)::BIGINT AS event_5,
  count(*) FILTER (WHERE event = 6)::BIGINT AS event_6,
  count(*) FILTER (WHERE event = 9)::BIGINT AS event_9,
  count(*) FILTER (WHERE event = 10)::BIGINT AS event_10,
  count(*) FILTER (WHERE event = 15)::BIGINT AS event_15,
  count(*) FILTER (WHERE event = 26)::BIGINT AS event_26,
  count(*) FILTER (WHERE event = 43)::BIGINT AS event_43,
  count(*) FILTER (WHERE event = 47)::BIGINT AS event_47,
  count(*) FILTER (WHERE event = 48)::BIGINT AS event_48,
  count(*) FILTER (WHERE event = 51)::BIGINT AS event_51,
  count(*) FILTER (WHERE event = 52)::BIGINT AS event_52,
  count(*) FILTER (WHERE event = 55)::BIGINT AS event_55,
  count(*) FILTER (WHERE event = 56)::BIGINT AS event_56,
  count(*) FILTER (WHERE event = 66)::BIGINT AS event_66
FROM worker_log WHERE is_deleted = 0 GROUP BY worker_id
