WITH e AS (SELECT p.id, q.id AS neighbor_id, row_number() OVER (PARTITION BY p.id ORDER BY (p.a-q.a)*(p.a-q.a) + (p.b-q.b)*(p.b-q.b), q.id)::INTEGER AS rank, sqrt((p.a-q.a)*(p.a-q.a) + (p.b-q.b)*(p.b-q.b)) AS distance
FROM (SELECT collision_id id, latitude a, longitude b FROM collision_reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL) p JOIN (SELECT collision_id id, latitude a, longitude b FROM collision_reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL) q ON p.id <> q.id QUALIFY rank <= 20), l AS (SELECT id, 1.0 / greatest(avg(reach_distance), 1e-10) AS lrd FROM (SELECT e.id, e.neighbor_id, e.rank, greatest(e.distance, kd.k_distance) AS reach_distance FROM e JOIN (SELECT id, distance AS k_distance FROM e WHERE rank = 20) kd ON kd.id = e.neighbor_id) GROUP BY id), k AS (SELECT id, distance AS k_distance FROM e WHERE rank = 20)
SELECT e.id, any_value(k.k_distance) k_distance, any_value(lp.lrd) lrd, avg(lo.lrd) / any_value(lp.lrd) AS lof
FROM e JOIN l lo ON lo.id = e.neighbor_id JOIN l lp ON lp.id = e.id JOIN k ON k.id = e.id GROUP BY e.id
