SELECT 'district' AS "column", CASE WHEN (district IS NULL OR district = '' OR district = '""' OR lower(district) = 'nan') THEN '' ELSE district END AS level, count(*) n_rows FROM collision_reports GROUP BY 2 UNION ALL SELECT 'contributing_factor' AS "column", CASE WHEN (contributing_factor IS NULL OR contributing_factor = '' OR contributing_factor = '""' OR lower(contributing_factor) = 'nan') THEN '' ELSE contributing_factor END AS level, count(*) n_rows FROM collision_reports GROUP BY 2
