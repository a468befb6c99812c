WITH c AS (SELECT unnest(['district', 'zip_code', 'on_street', 'cross_street', 'contributing_factor', 'vehicle_type']) AS "column"), p AS (SELECT "column", count(*) AS n_levels, count(*) FILTER (WHERE NOT regexp_full_match(value, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) AS n_non_numeric FROM (SELECT DISTINCT 'district' AS "column", district::VARCHAR AS value FROM (SELECT * FROM collision_reports) WHERE NOT (district::VARCHAR IS NULL OR district::VARCHAR = '' OR district::VARCHAR = '""' OR lower(district::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'zip_code' AS "column", zip_code::VARCHAR AS value FROM (SELECT * FROM collision_reports) WHERE NOT (zip_code::VARCHAR IS NULL OR zip_code::VARCHAR = '' OR zip_code::VARCHAR = '""' OR lower(zip_code::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'on_street' AS "column", on_street::VARCHAR AS value FROM (SELECT * FROM collision_reports) WHERE NOT (on_street::VARCHAR IS NULL OR on_street::VARCHAR = '' OR on_street::VARCHAR = '""' OR lower(on_street::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'cross_street' AS "column", cross_street::VARCHAR AS value FROM (SELECT * FROM collision_reports) WHERE NOT (cross_street::VARCHAR IS NULL OR cross_street::VARCHAR = '' OR cross_street::VARCHAR = '""' OR lower(cross_street::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'contributing_factor' AS "column", contributing_factor::VARCHAR AS value FROM (SELECT * FROM collision_reports) WHERE NOT (contributing_factor::VARCHAR IS NULL OR contributing_factor::VARCHAR = '' OR contributing_factor::VARCHAR = '""' OR lower(contributing_factor::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'vehicle_type' AS "column", vehicle_type::VARCHAR AS value FROM (SELECT * FROM collision_reports) WHERE NOT (vehicle_type::VARCHAR IS NULL OR vehicle_type::VARCHAR = '' OR vehicle_type::VARCHAR = '""' OR lower(vehicle_type::VARCHAR) = 'nan')) GROUP BY 1)
SELECT c."column", coalesce(p.n_non_numeric, 0) n_non_numeric, coalesce(p.n_non_numeric, 0) <= 10 AS kept FROM c LEFT JOIN p USING ("column")
