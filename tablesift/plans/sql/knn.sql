SELECT p.id, q.id AS neighbor_id, row_number() OVER (PARTITION BY p.id ORDER BY (p.a-q.a)*(p.a-q.a) + (p.b-q.b)*(p.b-q.b), q.id)::INTEGER AS rank, sqrt((p.a-q.a)*(p.a-q.a) + (p.b-q.b)*(p.b-q.b)) AS distance
FROM (SELECT collision_id id, latitude a, longitude b FROM collision_reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL) p JOIN (SELECT collision_id id, latitude a, longitude b FROM collision_reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL) q ON p.id <> q.id QUALIFY rank <= 5
