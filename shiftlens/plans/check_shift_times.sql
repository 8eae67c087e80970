-- Groups created after they started or ending at or before their start.
SELECT id, created_at, starts_at, ends_at FROM shift_groups
WHERE coalesce(created_at > starts_at, false) OR coalesce(ends_at <= starts_at, false)
