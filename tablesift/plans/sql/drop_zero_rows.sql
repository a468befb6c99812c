SELECT reading_id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at, well_id NULLS FIRST, read_at NULLS FIRST, depth_ft NULLS FIRST, water_level_ft NULLS FIRST, temperature_c NULLS FIRST, conductivity_us_cm NULLS FIRST, ph NULLS FIRST, turbidity_ntu NULLS FIRST, status NULLS FIRST) rn FROM well_readings) WHERE rn = 1) WHERE NOT (depth_ft IS NULL OR isnan(depth_ft)) AND NOT (water_level_ft IS NULL OR isnan(water_level_ft)) AND NOT (temperature_c IS NULL OR isnan(temperature_c)) AND NOT (conductivity_us_cm IS NULL OR isnan(conductivity_us_cm)) AND NOT (ph IS NULL OR isnan(ph)) AND NOT (turbidity_ntu IS NULL OR isnan(turbidity_ntu)) AND NOT (depth_ft = 0 AND water_level_ft = 0 AND temperature_c = 0 AND conductivity_us_cm = 0 AND ph = 0 AND turbidity_ntu = 0)
