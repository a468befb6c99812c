WITH c AS (SELECT DISTINCT county v FROM wells), a AS (SELECT DISTINCT aquifer v FROM wells)
SELECT well_id, 'well_depth_ft' feature, well_depth_ft value FROM wells
UNION ALL SELECT well_id, 'elevation_ft', elevation_ft FROM wells
UNION ALL SELECT w.well_id, 'county_' || coalesce(c.v, ''), (w.county IS NOT DISTINCT FROM c.v)::DOUBLE FROM wells w, c
UNION ALL SELECT w.well_id, 'aquifer_' || coalesce(a.v, ''), (w.aquifer IS NOT DISTINCT FROM a.v)::DOUBLE FROM wells w, a
