-- Log rows naming a shift that does not exist.
SELECT id, shift_id FROM worker_log l WHERE shift_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shifts s WHERE s.id = l.shift_id)
