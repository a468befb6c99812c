WITH p AS (SELECT well_id id, latitude a, longitude b, elevation_ft c FROM wells WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND elevation_ft IS NOT NULL)
SELECT p.id, q.id AS neighbor_id, sqrt((p.a-q.a)*(p.a-q.a) + (p.b-q.b)*(p.b-q.b) + (p.c-q.c)*(p.c-q.c)) AS distance FROM p, p q
