SELECT reading_id, received_at, CASE WHEN (depth_ft IS NULL OR isnan(depth_ft)) THEN 0.0 ELSE depth_ft END AS depth_ft, CASE WHEN (water_level_ft IS NULL OR isnan(water_level_ft)) THEN 0.0 ELSE water_level_ft END AS water_level_ft, CASE WHEN (temperature_c IS NULL OR isnan(temperature_c)) THEN 0.0 ELSE temperature_c END AS temperature_c, CASE WHEN (conductivity_us_cm IS NULL OR isnan(conductivity_us_cm)) THEN 0.0 ELSE conductivity_us_cm END AS conductivity_us_cm, CASE WHEN (ph IS NULL OR isnan(ph)) THEN 0.0 ELSE ph END AS ph, CASE WHEN (turbidity_ntu IS NULL OR isnan(turbidity_ntu)) THEN 0.0 ELSE turbidity_ntu END AS turbidity_ntu FROM well_readings
