SELECT * FROM well_readings ORDER BY reading_id, received_at LIMIT 5
