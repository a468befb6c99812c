SELECT collision_id, (row_number() OVER (ORDER BY crash_at, collision_id) - 1)::BIGINT AS row_id FROM collision_reports
