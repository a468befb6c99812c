SELECT row_id, regexp_extract(source_file, 'fy(\d+)', 1)::INTEGER AS fiscal_year, boro_block_lot,
 CASE WHEN (year_built IS NULL OR year_built = '' OR year_built = '""' OR lower(year_built) = 'nan') THEN NULL ELSE trim(year_built)::INTEGER END AS year_built, CASE WHEN (total_units IS NULL OR total_units = '' OR total_units = '""' OR lower(total_units) = 'nan') THEN NULL ELSE trim(total_units)::BIGINT END AS total_units, CASE WHEN (gross_sqft IS NULL OR gross_sqft = '' OR gross_sqft = '""' OR lower(gross_sqft) = 'nan') THEN NULL ELSE trim(gross_sqft)::BIGINT END AS gross_sqft,
 CASE WHEN (full_market_value IS NULL OR full_market_value = '' OR full_market_value = '""' OR lower(full_market_value) = 'nan') THEN NULL ELSE trim(full_market_value)::BIGINT END AS full_market_value, CASE WHEN (market_value_per_sqft IS NULL OR market_value_per_sqft = '' OR market_value_per_sqft = '""' OR lower(market_value_per_sqft) = 'nan') THEN NULL ELSE trim(market_value_per_sqft)::DOUBLE END AS market_value_per_sqft
FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles') AND NOT (boro_block_lot IS NULL OR boro_block_lot = '' OR boro_block_lot = '""' OR lower(boro_block_lot) = 'nan') AND ((year_built IS NULL OR year_built = '' OR year_built = '""' OR lower(year_built) = 'nan') OR coalesce(regexp_full_match(trim(year_built), '^[+-]?\d+$'), false)) AND ((total_units IS NULL OR total_units = '' OR total_units = '""' OR lower(total_units) = 'nan') OR coalesce(regexp_full_match(trim(total_units), '^[+-]?\d+$'), false)) AND ((gross_sqft IS NULL OR gross_sqft = '' OR gross_sqft = '""' OR lower(gross_sqft) = 'nan') OR coalesce(regexp_full_match(trim(gross_sqft), '^[+-]?\d+$'), false)) AND ((est_gross_income IS NULL OR est_gross_income = '' OR est_gross_income = '""' OR lower(est_gross_income) = 'nan') OR coalesce(regexp_full_match(trim(est_gross_income), '^[+-]?\d+$'), false)) AND ((full_market_value IS NULL OR full_market_value = '' OR full_market_value = '""' OR lower(full_market_value) = 'nan') OR coalesce(regexp_full_match(trim(full_market_value), '^[+-]?\d+$'), false)) AND ((comp1_year_built IS NULL OR comp1_year_built = '' OR comp1_year_built = '""' OR lower(comp1_year_built) = 'nan') OR coalesce(regexp_full_match(trim(comp1_year_built), '^[+-]?\d+$'), false)) AND ((comp1_total_units IS NULL OR comp1_total_units = '' OR comp1_total_units = '""' OR lower(comp1_total_units) = 'nan') OR coalesce(regexp_full_match(trim(comp1_total_units), '^[+-]?\d+$'), false)) AND ((comp1_gross_sqft IS NULL OR comp1_gross_sqft = '' OR comp1_gross_sqft = '""' OR lower(comp1_gross_sqft) = 'nan') OR coalesce(regexp_full_match(trim(comp1_gross_sqft), '^[+-]?\d+$'), false)) AND ((comp1_full_market_value IS NULL OR comp1_full_market_value = '' OR comp1_full_market_value = '""' OR lower(comp1_full_market_value) = 'nan') OR coalesce(regexp_full_match(trim(comp1_full_market_value), '^[+-]?\d+$'), false)) AND ((comp2_year_built IS NULL OR comp2_year_built = '' OR comp2_year_built = '""' OR lower(comp2_year_built) = 'nan') OR coalesce(regexp_full_match(trim(comp2_year_built), '^[+-]?\d+$'), false)) AND ((comp2_total_units IS NULL OR comp2_total_units = '' OR comp2_total_units = '""' OR lower(comp2_total_units) = 'nan') OR coalesce(regexp_full_match(trim(comp2_total_units), '^[+-]?\d+$'), false)) AND ((comp2_gross_sqft IS NULL OR comp2_gross_sqft = '' OR comp2_gross_sqft = '""' OR lower(comp2_gross_sqft) = 'nan') OR coalesce(regexp_full_match(trim(comp2_gross_sqft), '^[+-]?\d+$'), false)) AND ((comp2_full_market_value IS NULL OR comp2_full_market_value = '' OR comp2_full_market_value = '""' OR lower(comp2_full_market_value) = 'nan') OR coalesce(regexp_full_match(trim(comp2_full_market_value), '^[+-]?\d+$'), false)) AND ((gross_income_per_sqft IS NULL OR gross_income_per_sqft = '' OR gross_income_per_sqft = '""' OR lower(gross_income_per_sqft) = 'nan') OR coalesce(regexp_full_match(trim(gross_income_per_sqft), '^[+-]?(\d+(\.\d*)?|\.\d+)$'), false)) AND ((market_value_per_sqft IS NULL OR market_value_per_sqft = '' OR market_value_per_sqft = '""' OR lower(market_value_per_sqft) = 'nan') OR coalesce(regexp_full_match(trim(market_value_per_sqft), '^[+-]?(\d+(\.\d*)?|\.\d+)$'), false)) AND ((comp1_gross_income_per_sqft IS NULL OR comp1_gross_income_per_sqft = '' OR comp1_gross_income_per_sqft = '""' OR lower(comp1_gross_income_per_sqft) = 'nan') OR coalesce(regexp_full_match(trim(comp1_gross_income_per_sqft), '^[+-]?(\d+(\.\d*)?|\.\d+)$'), false)) AND ((comp1_dist_miles IS NULL OR comp1_dist_miles = '' OR comp1_dist_miles = '""' OR lower(comp1_dist_miles) = 'nan') OR coalesce(regexp_full_match(trim(comp1_dist_miles), '^[+-]?(\d+(\.\d*)?|\.\d+)$'), false)) AND ((comp2_gross_income_per_sqft IS NULL OR comp2_gross_income_per_sqft = '' OR comp2_gross_income_per_sqft = '""' OR lower(comp2_gross_income_per_sqft) = 'nan') OR coalesce(regexp_full_match(trim(comp2_gross_income_per_sqft), '^[+-]?(\d+(\.\d*)?|\.\d+)$'), false)) AND ((comp2_dist_miles IS NULL OR comp2_dist_miles = '' OR comp2_dist_miles = '""' OR lower(comp2_dist_miles) = 'nan') OR coalesce(regexp_full_match(trim(comp2_dist_miles), '^[+-]?(\d+(\.\d*)?|\.\d+)$'), false))
