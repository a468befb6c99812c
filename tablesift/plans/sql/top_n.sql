SELECT collision_id, row_number() OVER (ORDER BY persons_injured DESC, collision_id)::INTEGER AS rank, persons_injured FROM collision_reports WHERE persons_injured IS NOT NULL ORDER BY persons_injured DESC, collision_id LIMIT 10
