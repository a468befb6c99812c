WITH d AS (SELECT reading_id, count(*) n_deliveries, max(received_at) last_received_at FROM well_readings GROUP BY reading_id)
SELECT f.reading_id, f.well_id, f.read_at, f.received_at, f.depth_ft, f.water_level_ft, f.temperature_c, f.conductivity_us_cm, f.ph, f.turbidity_ntu, f.status, d.n_deliveries, d.last_received_at
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at, well_id NULLS FIRST, read_at NULLS FIRST, depth_ft NULLS FIRST, water_level_ft NULLS FIRST, temperature_c NULLS FIRST, conductivity_us_cm NULLS FIRST, ph NULLS FIRST, turbidity_ntu NULLS FIRST, status NULLS FIRST) rn FROM well_readings) WHERE rn = 1) f JOIN d USING (reading_id)
