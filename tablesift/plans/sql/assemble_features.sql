SELECT collision_id, [latitude::DOUBLE, longitude::DOUBLE, persons_injured::DOUBLE, vehicle_count::DOUBLE] AS features FROM collision_reports WHERE latitude IS NOT NULL AND isfinite(latitude::DOUBLE) AND longitude IS NOT NULL AND isfinite(longitude::DOUBLE) AND persons_injured IS NOT NULL AND isfinite(persons_injured::DOUBLE) AND vehicle_count IS NOT NULL AND isfinite(vehicle_count::DOUBLE)
