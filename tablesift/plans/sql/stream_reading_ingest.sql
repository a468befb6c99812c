SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at, well_id NULLS FIRST, read_at NULLS FIRST, depth_ft NULLS FIRST, water_level_ft NULLS FIRST, temperature_c NULLS FIRST, conductivity_us_cm NULLS FIRST, ph NULLS FIRST, turbidity_ntu NULLS FIRST, status NULLS FIRST) rn FROM well_readings) WHERE rn = 1
