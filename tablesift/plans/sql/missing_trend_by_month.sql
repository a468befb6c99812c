SELECT month, measure, n_readings, n_missing, n_missing::DOUBLE / n_readings AS missing_ratio FROM (SELECT date_trunc('month', read_at)::DATE AS month, 'depth_ft' AS measure, count(*) AS n_readings, count(*) FILTER (WHERE (depth_ft IS NULL OR isnan(depth_ft))) AS n_missing FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at, well_id NULLS FIRST, read_at NULLS FIRST, depth_ft NULLS FIRST, water_level_ft NULLS FIRST, temperature_c NULLS FIRST, conductivity_us_cm NULLS FIRST, ph NULLS FIRST, turbidity_ntu NULLS FIRST, status NULLS FIRST) rn FROM well_readings) WHERE rn = 1) GROUP BY 1 UNION ALL SELECT date_trunc('month', read_at)::DATE AS month, 'water_level_ft' AS measure, count(*) AS n_readings, count(*) FILTER (WHERE (water_level_ft IS NULL OR isnan(water_level_ft))) AS n_missing FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at, well_id NULLS FIRST, read_at NULLS FIRST, depth_ft NULLS FIRST, water_level_ft NULLS FIRST, temperature_c NULLS FIRST, conductivity_us_cm NULLS FIRST, ph NULLS FIRST, turbidity_ntu NULLS FIRST, status NULLS FIRST) rn FROM well_readings) WHERE rn = 1) GROUP BY 1 UNION ALL SELECT date_trunc('month', read_at)::DATE AS month, 'temperature_c' AS measure, count(*) AS n_readings, count(*) FILTER (WHERE (temperature_c IS NULL OR isnan(temperature_c))) AS n_missing FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at, well_id NULLS FIRST, read_at NULLS FIRST, depth_ft NULLS FIRST, water_level_ft NULLS FIRST, temperature_c NULLS FIRST, conductivity_us_cm NULLS FIRST, ph NULLS FIRST, turbidity_ntu NULLS FIRST, status NULLS FIRST) rn FROM well_readings) WHERE rn = 1) GROUP BY 1 UNION ALL SELECT date_trunc('month', read_at)::DATE AS month, 'conductivity_us_cm' AS measure, count(*) AS n_readings, count(*) FILTER (WHERE (conductivity_us_cm IS NULL OR isnan(conductivity_us_cm))) AS n_missing FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at, well_id NULLS FIRST, read_at NULLS FIRST, depth_ft NULLS FIRST, water_level_ft NULLS FIRST, temperature_c NULLS FIRST, conductivity_us_cm NULLS FIRST, ph NULLS FIRST, turbidity_ntu NULLS FIRST, status NULLS FIRST) rn FROM well_readings) WHERE rn = 1) GROUP BY 1 UNION ALL SELECT date_trunc('month', read_at)::DATE AS month, 'ph' AS measure, count(*) AS n_readings, count(*) FILTER (WHERE (ph IS NULL OR isnan(ph))) AS n_missing FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at, well_id NULLS FIRST, read_at NULLS FIRST, depth_ft NULLS FIRST, water_level_ft NULLS FIRST, temperature_c NULLS FIRST, conductivity_us_cm NULLS FIRST, ph NULLS FIRST, turbidity_ntu NULLS FIRST, status NULLS FIRST) rn FROM well_readings) WHERE rn = 1) GROUP BY 1 UNION ALL SELECT date_trunc('month', read_at)::DATE AS month, 'turbidity_ntu' AS measure, count(*) AS n_readings, count(*) FILTER (WHERE (turbidity_ntu IS NULL OR isnan(turbidity_ntu))) AS n_missing FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at, well_id NULLS FIRST, read_at NULLS FIRST, depth_ft NULLS FIRST, water_level_ft NULLS FIRST, temperature_c NULLS FIRST, conductivity_us_cm NULLS FIRST, ph NULLS FIRST, turbidity_ntu NULLS FIRST, status NULLS FIRST) rn FROM well_readings) WHERE rn = 1) GROUP BY 1)
