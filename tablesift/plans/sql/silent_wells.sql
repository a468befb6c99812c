WITH r AS (SELECT well_id, read_at FROM well_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at, well_id, read_at) = 1),
p AS (SELECT min(read_at) AS a, max(read_at) AS b FROM r),
marks AS (SELECT well_id, read_at FROM r UNION ALL SELECT DISTINCT well_id, a FROM wells, p UNION ALL SELECT DISTINCT well_id, b FROM wells, p),
gaps AS (SELECT well_id, read_at AS f, lead(read_at) OVER (PARTITION BY well_id ORDER BY read_at) AS u FROM marks),
best AS (SELECT * FROM gaps WHERE u IS NOT NULL QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY u - f DESC, f) = 1),
n AS (SELECT well_id, count(*) AS n_readings FROM r GROUP BY well_id)
SELECT DISTINCT w.well_id, f AS silent_from, u AS silent_until, (epoch_us(u) - epoch_us(f)) / 3.6e9 AS silent_hours, coalesce(n_readings, 0) AS n_readings FROM wells w JOIN best USING (well_id) LEFT JOIN n ON n.well_id = w.well_id
