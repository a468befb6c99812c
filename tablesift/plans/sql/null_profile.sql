SELECT 'collision_id' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (collision_id IS NULL)) AS n_missing, count(*) FILTER (WHERE (collision_id IS NULL))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'crash_at' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (crash_at IS NULL)) AS n_missing, count(*) FILTER (WHERE (crash_at IS NULL))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'district' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (district IS NULL OR district = '' OR district = '""' OR lower(district) = 'nan')) AS n_missing, count(*) FILTER (WHERE (district IS NULL OR district = '' OR district = '""' OR lower(district) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'zip_code' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (zip_code IS NULL OR zip_code = '' OR zip_code = '""' OR lower(zip_code) = 'nan')) AS n_missing, count(*) FILTER (WHERE (zip_code IS NULL OR zip_code = '' OR zip_code = '""' OR lower(zip_code) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'latitude' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (latitude IS NULL OR isnan(latitude))) AS n_missing, count(*) FILTER (WHERE (latitude IS NULL OR isnan(latitude)))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'longitude' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (longitude IS NULL OR isnan(longitude))) AS n_missing, count(*) FILTER (WHERE (longitude IS NULL OR isnan(longitude)))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'on_street' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (on_street IS NULL OR on_street = '' OR on_street = '""' OR lower(on_street) = 'nan')) AS n_missing, count(*) FILTER (WHERE (on_street IS NULL OR on_street = '' OR on_street = '""' OR lower(on_street) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'cross_street' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (cross_street IS NULL OR cross_street = '' OR cross_street = '""' OR lower(cross_street) = 'nan')) AS n_missing, count(*) FILTER (WHERE (cross_street IS NULL OR cross_street = '' OR cross_street = '""' OR lower(cross_street) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'persons_injured' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (persons_injured IS NULL)) AS n_missing, count(*) FILTER (WHERE (persons_injured IS NULL))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'persons_killed' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (persons_killed IS NULL)) AS n_missing, count(*) FILTER (WHERE (persons_killed IS NULL))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'pedestrians_injured' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (pedestrians_injured IS NULL)) AS n_missing, count(*) FILTER (WHERE (pedestrians_injured IS NULL))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'cyclists_injured' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (cyclists_injured IS NULL)) AS n_missing, count(*) FILTER (WHERE (cyclists_injured IS NULL))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'motorists_injured' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (motorists_injured IS NULL)) AS n_missing, count(*) FILTER (WHERE (motorists_injured IS NULL))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'contributing_factor' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (contributing_factor IS NULL OR contributing_factor = '' OR contributing_factor = '""' OR lower(contributing_factor) = 'nan')) AS n_missing, count(*) FILTER (WHERE (contributing_factor IS NULL OR contributing_factor = '' OR contributing_factor = '""' OR lower(contributing_factor) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'vehicle_type' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (vehicle_type IS NULL OR vehicle_type = '' OR vehicle_type = '""' OR lower(vehicle_type) = 'nan')) AS n_missing, count(*) FILTER (WHERE (vehicle_type IS NULL OR vehicle_type = '' OR vehicle_type = '""' OR lower(vehicle_type) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM collision_reports UNION ALL SELECT 'vehicle_count' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (vehicle_count IS NULL)) AS n_missing, count(*) FILTER (WHERE (vehicle_count IS NULL))::DOUBLE / count(*) AS missing_ratio FROM collision_reports
