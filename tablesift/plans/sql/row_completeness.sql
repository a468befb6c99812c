SELECT row_id, 32 - ((boro_block_lot IS NULL OR boro_block_lot = '' OR boro_block_lot = '""' OR lower(boro_block_lot) = 'nan')::BIGINT + (condo_section IS NULL OR condo_section = '' OR condo_section = '""' OR lower(condo_section) = 'nan')::BIGINT + (address IS NULL OR address = '' OR address = '""' OR lower(address) = 'nan')::BIGINT + (neighborhood IS NULL OR neighborhood = '' OR neighborhood = '""' OR lower(neighborhood) = 'nan')::BIGINT + (building_class IS NULL OR building_class = '' OR building_class = '""' OR lower(building_class) = 'nan')::BIGINT + (year_built IS NULL OR year_built = '' OR year_built = '""' OR lower(year_built) = 'nan')::BIGINT + (total_units IS NULL OR total_units = '' OR total_units = '""' OR lower(total_units) = 'nan')::BIGINT + (gross_sqft IS NULL OR gross_sqft = '' OR gross_sqft = '""' OR lower(gross_sqft) = 'nan')::BIGINT + (est_gross_income IS NULL OR est_gross_income = '' OR est_gross_income = '""' OR lower(est_gross_income) = 'nan')::BIGINT + (gross_income_per_sqft IS NULL OR gross_income_per_sqft = '' OR gross_income_per_sqft = '""' OR lower(gross_income_per_sqft) = 'nan')::BIGINT + (full_market_value IS NULL OR full_market_value = '' OR full_market_value = '""' OR lower(full_market_value) = 'nan')::BIGINT + (market_value_per_sqft IS NULL OR market_value_per_sqft = '' OR market_value_per_sqft = '""' OR lower(market_value_per_sqft) = 'nan')::BIGINT + (comp1_boro_block_lot IS NULL OR comp1_boro_block_lot = '' OR comp1_boro_block_lot = '""' OR lower(comp1_boro_block_lot) = 'nan')::BIGINT + (comp1_address IS NULL OR comp1_address = '' OR comp1_address = '""' OR lower(comp1_address) = 'nan')::BIGINT + (comp1_neighborhood IS NULL OR comp1_neighborhood = '' OR comp1_neighborhood = '""' OR lower(comp1_neighborhood) = 'nan')::BIGINT + (comp1_building_class IS NULL OR comp1_building_class = '' OR comp1_building_class = '""' OR lower(comp1_building_class) = 'nan')::BIGINT + (comp1_year_built IS NULL OR comp1_year_built = '' OR comp1_year_built = '""' OR lower(comp1_year_built) = 'nan')::BIGINT + (comp1_total_units IS NULL OR comp1_total_units = '' OR comp1_total_units = '""' OR lower(comp1_total_units) = 'nan')::BIGINT + (comp1_gross_sqft IS NULL OR comp1_gross_sqft = '' OR comp1_gross_sqft = '""' OR lower(comp1_gross_sqft) = 'nan')::BIGINT + (comp1_gross_income_per_sqft IS NULL OR comp1_gross_income_per_sqft = '' OR comp1_gross_income_per_sqft = '""' OR lower(comp1_gross_income_per_sqft) = 'nan')::BIGINT + (comp1_full_market_value IS NULL OR comp1_full_market_value = '' OR comp1_full_market_value = '""' OR lower(comp1_full_market_value) = 'nan')::BIGINT + (comp1_dist_miles IS NULL OR comp1_dist_miles = '' OR comp1_dist_miles = '""' OR lower(comp1_dist_miles) = 'nan')::BIGINT + (comp2_boro_block_lot IS NULL OR comp2_boro_block_lot = '' OR comp2_boro_block_lot = '""' OR lower(comp2_boro_block_lot) = 'nan')::BIGINT + (comp2_address IS NULL OR comp2_address = '' OR comp2_address = '""' OR lower(comp2_address) = 'nan')::BIGINT + (comp2_neighborhood IS NULL OR comp2_neighborhood = '' OR comp2_neighborhood = '""' OR lower(comp2_neighborhood) = 'nan')::BIGINT + (comp2_building_class IS NULL OR comp2_building_class = '' OR comp2_building_class = '""' OR lower(comp2_building_class) = 'nan')::BIGINT + (comp2_year_built IS NULL OR comp2_year_built = '' OR comp2_year_built = '""' OR lower(comp2_year_built) = 'nan')::BIGINT + (comp2_total_units IS NULL OR comp2_total_units = '' OR comp2_total_units = '""' OR lower(comp2_total_units) = 'nan')::BIGINT + (comp2_gross_sqft IS NULL OR comp2_gross_sqft = '' OR comp2_gross_sqft = '""' OR lower(comp2_gross_sqft) = 'nan')::BIGINT + (comp2_gross_income_per_sqft IS NULL OR comp2_gross_income_per_sqft = '' OR comp2_gross_income_per_sqft = '""' OR lower(comp2_gross_income_per_sqft) = 'nan')::BIGINT + (comp2_full_market_value IS NULL OR comp2_full_market_value = '' OR comp2_full_market_value = '""' OR lower(comp2_full_market_value) = 'nan')::BIGINT + (comp2_dist_miles IS NULL OR comp2_dist_miles = '' OR comp2_dist_miles = '""' OR lower(comp2_dist_miles) = 'nan')::BIGINT) AS n_filled, ((boro_block_lot IS NULL OR boro_block_lot = '' OR boro_block_lot = '""' OR lower(boro_block_lot) = 'nan')::BIGINT + (condo_section IS NULL OR condo_section = '' OR condo_section = '""' OR lower(condo_section) = 'nan')::BIGINT + (address IS NULL OR address = '' OR address = '""' OR lower(address) = 'nan')::BIGINT + (neighborhood IS NULL OR neighborhood = '' OR neighborhood = '""' OR lower(neighborhood) = 'nan')::BIGINT + (building_class IS NULL OR building_class = '' OR building_class = '""' OR lower(building_class) = 'nan')::BIGINT + (year_built IS NULL OR year_built = '' OR year_built = '""' OR lower(year_built) = 'nan')::BIGINT + (total_units IS NULL OR total_units = '' OR total_units = '""' OR lower(total_units) = 'nan')::BIGINT + (gross_sqft IS NULL OR gross_sqft = '' OR gross_sqft = '""' OR lower(gross_sqft) = 'nan')::BIGINT + (est_gross_income IS NULL OR est_gross_income = '' OR est_gross_income = '""' OR lower(est_gross_income) = 'nan')::BIGINT + (gross_income_per_sqft IS NULL OR gross_income_per_sqft = '' OR gross_income_per_sqft = '""' OR lower(gross_income_per_sqft) = 'nan')::BIGINT + (full_market_value IS NULL OR full_market_value = '' OR full_market_value = '""' OR lower(full_market_value) = 'nan')::BIGINT + (market_value_per_sqft IS NULL OR market_value_per_sqft = '' OR market_value_per_sqft = '""' OR lower(market_value_per_sqft) = 'nan')::BIGINT + (comp1_boro_block_lot IS NULL OR comp1_boro_block_lot = '' OR comp1_boro_block_lot = '""' OR lower(comp1_boro_block_lot) = 'nan')::BIGINT + (comp1_address IS NULL OR comp1_address = '' OR comp1_address = '""' OR lower(comp1_address) = 'nan')::BIGINT + (comp1_neighborhood IS NULL OR comp1_neighborhood = '' OR comp1_neighborhood = '""' OR lower(comp1_neighborhood) = 'nan')::BIGINT + (comp1_building_class IS NULL OR comp1_building_class = '' OR comp1_building_class = '""' OR lower(comp1_building_class) = 'nan')::BIGINT + (comp1_year_built IS NULL OR comp1_year_built = '' OR comp1_year_built = '""' OR lower(comp1_year_built) = 'nan')::BIGINT + (comp1_total_units IS NULL OR comp1_total_units = '' OR comp1_total_units = '""' OR lower(comp1_total_units) = 'nan')::BIGINT + (comp1_gross_sqft IS NULL OR comp1_gross_sqft = '' OR comp1_gross_sqft = '""' OR lower(comp1_gross_sqft) = 'nan')::BIGINT + (comp1_gross_income_per_sqft IS NULL OR comp1_gross_income_per_sqft = '' OR comp1_gross_income_per_sqft = '""' OR lower(comp1_gross_income_per_sqft) = 'nan')::BIGINT + (comp1_full_market_value IS NULL OR comp1_full_market_value = '' OR comp1_full_market_value = '""' OR lower(comp1_full_market_value) = 'nan')::BIGINT + (comp1_dist_miles IS NULL OR comp1_dist_miles = '' OR comp1_dist_miles = '""' OR lower(comp1_dist_miles) = 'nan')::BIGINT + (comp2_boro_block_lot IS NULL OR comp2_boro_block_lot = '' OR comp2_boro_block_lot = '""' OR lower(comp2_boro_block_lot) = 'nan')::BIGINT + (comp2_address IS NULL OR comp2_address = '' OR comp2_address = '""' OR lower(comp2_address) = 'nan')::BIGINT + (comp2_neighborhood IS NULL OR comp2_neighborhood = '' OR comp2_neighborhood = '""' OR lower(comp2_neighborhood) = 'nan')::BIGINT + (comp2_building_class IS NULL OR comp2_building_class = '' OR comp2_building_class = '""' OR lower(comp2_building_class) = 'nan')::BIGINT + (comp2_year_built IS NULL OR comp2_year_built = '' OR comp2_year_built = '""' OR lower(comp2_year_built) = 'nan')::BIGINT + (comp2_total_units IS NULL OR comp2_total_units = '' OR comp2_total_units = '""' OR lower(comp2_total_units) = 'nan')::BIGINT + (comp2_gross_sqft IS NULL OR comp2_gross_sqft = '' OR comp2_gross_sqft = '""' OR lower(comp2_gross_sqft) = 'nan')::BIGINT + (comp2_gross_income_per_sqft IS NULL OR comp2_gross_income_per_sqft = '' OR comp2_gross_income_per_sqft = '""' OR lower(comp2_gross_income_per_sqft) = 'nan')::BIGINT + (comp2_full_market_value IS NULL OR comp2_full_market_value = '' OR comp2_full_market_value = '""' OR lower(comp2_full_market_value) = 'nan')::BIGINT + (comp2_dist_miles IS NULL OR comp2_dist_miles = '' OR comp2_dist_miles = '""' OR lower(comp2_dist_miles) = 'nan')::BIGINT) AS n_missing FROM valuation_rows
