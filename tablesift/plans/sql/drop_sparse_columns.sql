SELECT "column", missing_ratio, missing_ratio <= 0.1 AS kept FROM (SELECT 'boro_block_lot' AS "column", count(*) FILTER (WHERE (boro_block_lot IS NULL OR boro_block_lot = '' OR boro_block_lot = '""' OR lower(boro_block_lot) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'condo_section' AS "column", count(*) FILTER (WHERE (condo_section IS NULL OR condo_section = '' OR condo_section = '""' OR lower(condo_section) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'address' AS "column", count(*) FILTER (WHERE (address IS NULL OR address = '' OR address = '""' OR lower(address) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'neighborhood' AS "column", count(*) FILTER (WHERE (neighborhood IS NULL OR neighborhood = '' OR neighborhood = '""' OR lower(neighborhood) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'building_class' AS "column", count(*) FILTER (WHERE (building_class IS NULL OR building_class = '' OR building_class = '""' OR lower(building_class) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'year_built' AS "column", count(*) FILTER (WHERE (year_built IS NULL OR year_built = '' OR year_built = '""' OR lower(year_built) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'total_units' AS "column", count(*) FILTER (WHERE (total_units IS NULL OR total_units = '' OR total_units = '""' OR lower(total_units) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'gross_sqft' AS "column", count(*) FILTER (WHERE (gross_sqft IS NULL OR gross_sqft = '' OR gross_sqft = '""' OR lower(gross_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'est_gross_income' AS "column", count(*) FILTER (WHERE (est_gross_income IS NULL OR est_gross_income = '' OR est_gross_income = '""' OR lower(est_gross_income) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'gross_income_per_sqft' AS "column", count(*) FILTER (WHERE (gross_income_per_sqft IS NULL OR gross_income_per_sqft = '' OR gross_income_per_sqft = '""' OR lower(gross_income_per_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'full_market_value' AS "column", count(*) FILTER (WHERE (full_market_value IS NULL OR full_market_value = '' OR full_market_value = '""' OR lower(full_market_value) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'market_value_per_sqft' AS "column", count(*) FILTER (WHERE (market_value_per_sqft IS NULL OR market_value_per_sqft = '' OR market_value_per_sqft = '""' OR lower(market_value_per_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp1_boro_block_lot' AS "column", count(*) FILTER (WHERE (comp1_boro_block_lot IS NULL OR comp1_boro_block_lot = '' OR comp1_boro_block_lot = '""' OR lower(comp1_boro_block_lot) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp1_address' AS "column", count(*) FILTER (WHERE (comp1_address IS NULL OR comp1_address = '' OR comp1_address = '""' OR lower(comp1_address) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp1_neighborhood' AS "column", count(*) FILTER (WHERE (comp1_neighborhood IS NULL OR comp1_neighborhood = '' OR comp1_neighborhood = '""' OR lower(comp1_neighborhood) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp1_building_class' AS "column", count(*) FILTER (WHERE (comp1_building_class IS NULL OR comp1_building_class = '' OR comp1_building_class = '""' OR lower(comp1_building_class) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp1_year_built' AS "column", count(*) FILTER (WHERE (comp1_year_built IS NULL OR comp1_year_built = '' OR comp1_year_built = '""' OR lower(comp1_year_built) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp1_total_units' AS "column", count(*) FILTER (WHERE (comp1_total_units IS NULL OR comp1_total_units = '' OR comp1_total_units = '""' OR lower(comp1_total_units) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp1_gross_sqft' AS "column", count(*) FILTER (WHERE (comp1_gross_sqft IS NULL OR comp1_gross_sqft = '' OR comp1_gross_sqft = '""' OR lower(comp1_gross_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp1_gross_income_per_sqft' AS "column", count(*) FILTER (WHERE (comp1_gross_income_per_sqft IS NULL OR comp1_gross_income_per_sqft = '' OR comp1_gross_income_per_sqft = '""' OR lower(comp1_gross_income_per_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp1_full_market_value' AS "column", count(*) FILTER (WHERE (comp1_full_market_value IS NULL OR comp1_full_market_value = '' OR comp1_full_market_value = '""' OR lower(comp1_full_market_value) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp1_dist_miles' AS "column", count(*) FILTER (WHERE (comp1_dist_miles IS NULL OR comp1_dist_miles = '' OR comp1_dist_miles = '""' OR lower(comp1_dist_miles) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp2_boro_block_lot' AS "column", count(*) FILTER (WHERE (comp2_boro_block_lot IS NULL OR comp2_boro_block_lot = '' OR comp2_boro_block_lot = '""' OR lower(comp2_boro_block_lot) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp2_address' AS "column", count(*) FILTER (WHERE (comp2_address IS NULL OR comp2_address = '' OR comp2_address = '""' OR lower(comp2_address) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp2_neighborhood' AS "column", count(*) FILTER (WHERE (comp2_neighborhood IS NULL OR comp2_neighborhood = '' OR comp2_neighborhood = '""' OR lower(comp2_neighborhood) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp2_building_class' AS "column", count(*) FILTER (WHERE (comp2_building_class IS NULL OR comp2_building_class = '' OR comp2_building_class = '""' OR lower(comp2_building_class) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp2_year_built' AS "column", count(*) FILTER (WHERE (comp2_year_built IS NULL OR comp2_year_built = '' OR comp2_year_built = '""' OR lower(comp2_year_built) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp2_total_units' AS "column", count(*) FILTER (WHERE (comp2_total_units IS NULL OR comp2_total_units = '' OR comp2_total_units = '""' OR lower(comp2_total_units) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp2_gross_sqft' AS "column", count(*) FILTER (WHERE (comp2_gross_sqft IS NULL OR comp2_gross_sqft = '' OR comp2_gross_sqft = '""' OR lower(comp2_gross_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp2_gross_income_per_sqft' AS "column", count(*) FILTER (WHERE (comp2_gross_income_per_sqft IS NULL OR comp2_gross_income_per_sqft = '' OR comp2_gross_income_per_sqft = '""' OR lower(comp2_gross_income_per_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp2_full_market_value' AS "column", count(*) FILTER (WHERE (comp2_full_market_value IS NULL OR comp2_full_market_value = '' OR comp2_full_market_value = '""' OR lower(comp2_full_market_value) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows UNION ALL SELECT 'comp2_dist_miles' AS "column", count(*) FILTER (WHERE (comp2_dist_miles IS NULL OR comp2_dist_miles = '' OR comp2_dist_miles = '""' OR lower(comp2_dist_miles) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM valuation_rows)
