SELECT source_file, "column", n_rows, n_missing, n_missing::DOUBLE / n_rows AS missing_ratio FROM (SELECT source_file, 'boro_block_lot' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (boro_block_lot IS NULL OR boro_block_lot = '' OR boro_block_lot = '""' OR lower(boro_block_lot) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'condo_section' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (condo_section IS NULL OR condo_section = '' OR condo_section = '""' OR lower(condo_section) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'address' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (address IS NULL OR address = '' OR address = '""' OR lower(address) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'neighborhood' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (neighborhood IS NULL OR neighborhood = '' OR neighborhood = '""' OR lower(neighborhood) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'building_class' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (building_class IS NULL OR building_class = '' OR building_class = '""' OR lower(building_class) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'year_built' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (year_built IS NULL OR year_built = '' OR year_built = '""' OR lower(year_built) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'total_units' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (total_units IS NULL OR total_units = '' OR total_units = '""' OR lower(total_units) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'gross_sqft' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (gross_sqft IS NULL OR gross_sqft = '' OR gross_sqft = '""' OR lower(gross_sqft) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'est_gross_income' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (est_gross_income IS NULL OR est_gross_income = '' OR est_gross_income = '""' OR lower(est_gross_income) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'gross_income_per_sqft' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (gross_income_per_sqft IS NULL OR gross_income_per_sqft = '' OR gross_income_per_sqft = '""' OR lower(gross_income_per_sqft) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'full_market_value' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (full_market_value IS NULL OR full_market_value = '' OR full_market_value = '""' OR lower(full_market_value) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'market_value_per_sqft' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (market_value_per_sqft IS NULL OR market_value_per_sqft = '' OR market_value_per_sqft = '""' OR lower(market_value_per_sqft) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp1_boro_block_lot' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp1_boro_block_lot IS NULL OR comp1_boro_block_lot = '' OR comp1_boro_block_lot = '""' OR lower(comp1_boro_block_lot) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp1_address' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp1_address IS NULL OR comp1_address = '' OR comp1_address = '""' OR lower(comp1_address) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp1_neighborhood' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp1_neighborhood IS NULL OR comp1_neighborhood = '' OR comp1_neighborhood = '""' OR lower(comp1_neighborhood) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp1_building_class' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp1_building_class IS NULL OR comp1_building_class = '' OR comp1_building_class = '""' OR lower(comp1_building_class) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp1_year_built' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp1_year_built IS NULL OR comp1_year_built = '' OR comp1_year_built = '""' OR lower(comp1_year_built) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp1_total_units' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp1_total_units IS NULL OR comp1_total_units = '' OR comp1_total_units = '""' OR lower(comp1_total_units) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp1_gross_sqft' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp1_gross_sqft IS NULL OR comp1_gross_sqft = '' OR comp1_gross_sqft = '""' OR lower(comp1_gross_sqft) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp1_gross_income_per_sqft' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp1_gross_income_per_sqft IS NULL OR comp1_gross_income_per_sqft = '' OR comp1_gross_income_per_sqft = '""' OR lower(comp1_gross_income_per_sqft) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp1_full_market_value' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp1_full_market_value IS NULL OR comp1_full_market_value = '' OR comp1_full_market_value = '""' OR lower(comp1_full_market_value) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp1_dist_miles' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp1_dist_miles IS NULL OR comp1_dist_miles = '' OR comp1_dist_miles = '""' OR lower(comp1_dist_miles) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp2_boro_block_lot' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp2_boro_block_lot IS NULL OR comp2_boro_block_lot = '' OR comp2_boro_block_lot = '""' OR lower(comp2_boro_block_lot) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp2_address' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp2_address IS NULL OR comp2_address = '' OR comp2_address = '""' OR lower(comp2_address) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp2_neighborhood' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp2_neighborhood IS NULL OR comp2_neighborhood = '' OR comp2_neighborhood = '""' OR lower(comp2_neighborhood) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp2_building_class' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp2_building_class IS NULL OR comp2_building_class = '' OR comp2_building_class = '""' OR lower(comp2_building_class) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp2_year_built' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp2_year_built IS NULL OR comp2_year_built = '' OR comp2_year_built = '""' OR lower(comp2_year_built) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp2_total_units' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp2_total_units IS NULL OR comp2_total_units = '' OR comp2_total_units = '""' OR lower(comp2_total_units) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp2_gross_sqft' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp2_gross_sqft IS NULL OR comp2_gross_sqft = '' OR comp2_gross_sqft = '""' OR lower(comp2_gross_sqft) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp2_gross_income_per_sqft' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp2_gross_income_per_sqft IS NULL OR comp2_gross_income_per_sqft = '' OR comp2_gross_income_per_sqft = '""' OR lower(comp2_gross_income_per_sqft) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp2_full_market_value' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp2_full_market_value IS NULL OR comp2_full_market_value = '' OR comp2_full_market_value = '""' OR lower(comp2_full_market_value) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1 UNION ALL SELECT source_file, 'comp2_dist_miles' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE (comp2_dist_miles IS NULL OR comp2_dist_miles = '' OR comp2_dist_miles = '""' OR lower(comp2_dist_miles) = 'nan')) AS n_missing FROM valuation_rows GROUP BY 1)
