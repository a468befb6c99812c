WITH l AS (SELECT DISTINCT CASE WHEN (district IS NULL OR district = '' OR district = '""' OR lower(district) = 'nan') THEN '' ELSE district END AS level FROM collision_reports)
SELECT r.collision_id, 'district_' || l.level AS feature, (CASE WHEN (r.district IS NULL OR r.district = '' OR r.district = '""' OR lower(r.district) = 'nan') THEN '' ELSE r.district END = l.level)::INTEGER AS value FROM collision_reports r, l
