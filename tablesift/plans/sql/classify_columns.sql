WITH c AS (SELECT unnest(['boro_block_lot', 'condo_section', 'address', 'neighborhood', 'building_class', 'year_built', 'total_units', 'gross_sqft', 'est_gross_income', 'gross_income_per_sqft', 'full_market_value', 'market_value_per_sqft', 'comp1_boro_block_lot', 'comp1_address', 'comp1_neighborhood', 'comp1_building_class', 'comp1_year_built', 'comp1_total_units', 'comp1_gross_sqft', 'comp1_gross_income_per_sqft', 'comp1_full_market_value', 'comp1_dist_miles', 'comp2_boro_block_lot', 'comp2_address', 'comp2_neighborhood', 'comp2_building_class', 'comp2_year_built', 'comp2_total_units', 'comp2_gross_sqft', 'comp2_gross_income_per_sqft', 'comp2_full_market_value', 'comp2_dist_miles']) AS "column"),
p AS (SELECT "column", count(*) AS n_levels, count(*) FILTER (WHERE NOT regexp_full_match(value, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) AS n_non_numeric FROM (SELECT DISTINCT 'boro_block_lot' AS "column", boro_block_lot::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (boro_block_lot::VARCHAR IS NULL OR boro_block_lot::VARCHAR = '' OR boro_block_lot::VARCHAR = '""' OR lower(boro_block_lot::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'condo_section' AS "column", condo_section::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (condo_section::VARCHAR IS NULL OR condo_section::VARCHAR = '' OR condo_section::VARCHAR = '""' OR lower(condo_section::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'address' AS "column", address::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (address::VARCHAR IS NULL OR address::VARCHAR = '' OR address::VARCHAR = '""' OR lower(address::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'neighborhood' AS "column", neighborhood::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (neighborhood::VARCHAR IS NULL OR neighborhood::VARCHAR = '' OR neighborhood::VARCHAR = '""' OR lower(neighborhood::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'building_class' AS "column", building_class::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (building_class::VARCHAR IS NULL OR building_class::VARCHAR = '' OR building_class::VARCHAR = '""' OR lower(building_class::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'year_built' AS "column", year_built::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (year_built::VARCHAR IS NULL OR year_built::VARCHAR = '' OR year_built::VARCHAR = '""' OR lower(year_built::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'total_units' AS "column", total_units::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (total_units::VARCHAR IS NULL OR total_units::VARCHAR = '' OR total_units::VARCHAR = '""' OR lower(total_units::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'gross_sqft' AS "column", gross_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (gross_sqft::VARCHAR IS NULL OR gross_sqft::VARCHAR = '' OR gross_sqft::VARCHAR = '""' OR lower(gross_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'est_gross_income' AS "column", est_gross_income::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (est_gross_income::VARCHAR IS NULL OR est_gross_income::VARCHAR = '' OR est_gross_income::VARCHAR = '""' OR lower(est_gross_income::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'gross_income_per_sqft' AS "column", gross_income_per_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (gross_income_per_sqft::VARCHAR IS NULL OR gross_income_per_sqft::VARCHAR = '' OR gross_income_per_sqft::VARCHAR = '""' OR lower(gross_income_per_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'full_market_value' AS "column", full_market_value::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (full_market_value::VARCHAR IS NULL OR full_market_value::VARCHAR = '' OR full_market_value::VARCHAR = '""' OR lower(full_market_value::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'market_value_per_sqft' AS "column", market_value_per_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (market_value_per_sqft::VARCHAR IS NULL OR market_value_per_sqft::VARCHAR = '' OR market_value_per_sqft::VARCHAR = '""' OR lower(market_value_per_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_boro_block_lot' AS "column", comp1_boro_block_lot::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp1_boro_block_lot::VARCHAR IS NULL OR comp1_boro_block_lot::VARCHAR = '' OR comp1_boro_block_lot::VARCHAR = '""' OR lower(comp1_boro_block_lot::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_address' AS "column", comp1_address::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp1_address::VARCHAR IS NULL OR comp1_address::VARCHAR = '' OR comp1_address::VARCHAR = '""' OR lower(comp1_address::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_neighborhood' AS "column", comp1_neighborhood::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp1_neighborhood::VARCHAR IS NULL OR comp1_neighborhood::VARCHAR = '' OR comp1_neighborhood::VARCHAR = '""' OR lower(comp1_neighborhood::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_building_class' AS "column", comp1_building_class::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp1_building_class::VARCHAR IS NULL OR comp1_building_class::VARCHAR = '' OR comp1_building_class::VARCHAR = '""' OR lower(comp1_building_class::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_year_built' AS "column", comp1_year_built::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp1_year_built::VARCHAR IS NULL OR comp1_year_built::VARCHAR = '' OR comp1_year_built::VARCHAR = '""' OR lower(comp1_year_built::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_total_units' AS "column", comp1_total_units::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp1_total_units::VARCHAR IS NULL OR comp1_total_units::VARCHAR = '' OR comp1_total_units::VARCHAR = '""' OR lower(comp1_total_units::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_gross_sqft' AS "column", comp1_gross_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp1_gross_sqft::VARCHAR IS NULL OR comp1_gross_sqft::VARCHAR = '' OR comp1_gross_sqft::VARCHAR = '""' OR lower(comp1_gross_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_gross_income_per_sqft' AS "column", comp1_gross_income_per_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp1_gross_income_per_sqft::VARCHAR IS NULL OR comp1_gross_income_per_sqft::VARCHAR = '' OR comp1_gross_income_per_sqft::VARCHAR = '""' OR lower(comp1_gross_income_per_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_full_market_value' AS "column", comp1_full_market_value::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp1_full_market_value::VARCHAR IS NULL OR comp1_full_market_value::VARCHAR = '' OR comp1_full_market_value::VARCHAR = '""' OR lower(comp1_full_market_value::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_dist_miles' AS "column", comp1_dist_miles::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp1_dist_miles::VARCHAR IS NULL OR comp1_dist_miles::VARCHAR = '' OR comp1_dist_miles::VARCHAR = '""' OR lower(comp1_dist_miles::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_boro_block_lot' AS "column", comp2_boro_block_lot::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp2_boro_block_lot::VARCHAR IS NULL OR comp2_boro_block_lot::VARCHAR = '' OR comp2_boro_block_lot::VARCHAR = '""' OR lower(comp2_boro_block_lot::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_address' AS "column", comp2_address::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp2_address::VARCHAR IS NULL OR comp2_address::VARCHAR = '' OR comp2_address::VARCHAR = '""' OR lower(comp2_address::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_neighborhood' AS "column", comp2_neighborhood::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp2_neighborhood::VARCHAR IS NULL OR comp2_neighborhood::VARCHAR = '' OR comp2_neighborhood::VARCHAR = '""' OR lower(comp2_neighborhood::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_building_class' AS "column", comp2_building_class::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp2_building_class::VARCHAR IS NULL OR comp2_building_class::VARCHAR = '' OR comp2_building_class::VARCHAR = '""' OR lower(comp2_building_class::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_year_built' AS "column", comp2_year_built::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp2_year_built::VARCHAR IS NULL OR comp2_year_built::VARCHAR = '' OR comp2_year_built::VARCHAR = '""' OR lower(comp2_year_built::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_total_units' AS "column", comp2_total_units::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp2_total_units::VARCHAR IS NULL OR comp2_total_units::VARCHAR = '' OR comp2_total_units::VARCHAR = '""' OR lower(comp2_total_units::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_gross_sqft' AS "column", comp2_gross_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp2_gross_sqft::VARCHAR IS NULL OR comp2_gross_sqft::VARCHAR = '' OR comp2_gross_sqft::VARCHAR = '""' OR lower(comp2_gross_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_gross_income_per_sqft' AS "column", comp2_gross_income_per_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp2_gross_income_per_sqft::VARCHAR IS NULL OR comp2_gross_income_per_sqft::VARCHAR = '' OR comp2_gross_income_per_sqft::VARCHAR = '""' OR lower(comp2_gross_income_per_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_full_market_value' AS "column", comp2_full_market_value::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp2_full_market_value::VARCHAR IS NULL OR comp2_full_market_value::VARCHAR = '' OR comp2_full_market_value::VARCHAR = '""' OR lower(comp2_full_market_value::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_dist_miles' AS "column", comp2_dist_miles::VARCHAR AS value FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) WHERE NOT (comp2_dist_miles::VARCHAR IS NULL OR comp2_dist_miles::VARCHAR = '' OR comp2_dist_miles::VARCHAR = '""' OR lower(comp2_dist_miles::VARCHAR) = 'nan')) GROUP BY 1), r AS (SELECT 'boro_block_lot' AS "column", count(*) FILTER (WHERE (boro_block_lot IS NULL OR boro_block_lot = '' OR boro_block_lot = '""' OR lower(boro_block_lot) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'condo_section' AS "column", count(*) FILTER (WHERE (condo_section IS NULL OR condo_section = '' OR condo_section = '""' OR lower(condo_section) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'address' AS "column", count(*) FILTER (WHERE (address IS NULL OR address = '' OR address = '""' OR lower(address) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'neighborhood' AS "column", count(*) FILTER (WHERE (neighborhood IS NULL OR neighborhood = '' OR neighborhood = '""' OR lower(neighborhood) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'building_class' AS "column", count(*) FILTER (WHERE (building_class IS NULL OR building_class = '' OR building_class = '""' OR lower(building_class) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'year_built' AS "column", count(*) FILTER (WHERE (year_built IS NULL OR year_built = '' OR year_built = '""' OR lower(year_built) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'total_units' AS "column", count(*) FILTER (WHERE (total_units IS NULL OR total_units = '' OR total_units = '""' OR lower(total_units) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'gross_sqft' AS "column", count(*) FILTER (WHERE (gross_sqft IS NULL OR gross_sqft = '' OR gross_sqft = '""' OR lower(gross_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'est_gross_income' AS "column", count(*) FILTER (WHERE (est_gross_income IS NULL OR est_gross_income = '' OR est_gross_income = '""' OR lower(est_gross_income) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'gross_income_per_sqft' AS "column", count(*) FILTER (WHERE (gross_income_per_sqft IS NULL OR gross_income_per_sqft = '' OR gross_income_per_sqft = '""' OR lower(gross_income_per_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'full_market_value' AS "column", count(*) FILTER (WHERE (full_market_value IS NULL OR full_market_value = '' OR full_market_value = '""' OR lower(full_market_value) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'market_value_per_sqft' AS "column", count(*) FILTER (WHERE (market_value_per_sqft IS NULL OR market_value_per_sqft = '' OR market_value_per_sqft = '""' OR lower(market_value_per_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp1_boro_block_lot' AS "column", count(*) FILTER (WHERE (comp1_boro_block_lot IS NULL OR comp1_boro_block_lot = '' OR comp1_boro_block_lot = '""' OR lower(comp1_boro_block_lot) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp1_address' AS "column", count(*) FILTER (WHERE (comp1_address IS NULL OR comp1_address = '' OR comp1_address = '""' OR lower(comp1_address) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp1_neighborhood' AS "column", count(*) FILTER (WHERE (comp1_neighborhood IS NULL OR comp1_neighborhood = '' OR comp1_neighborhood = '""' OR lower(comp1_neighborhood) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp1_building_class' AS "column", count(*) FILTER (WHERE (comp1_building_class IS NULL OR comp1_building_class = '' OR comp1_building_class = '""' OR lower(comp1_building_class) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp1_year_built' AS "column", count(*) FILTER (WHERE (comp1_year_built IS NULL OR comp1_year_built = '' OR comp1_year_built = '""' OR lower(comp1_year_built) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp1_total_units' AS "column", count(*) FILTER (WHERE (comp1_total_units IS NULL OR comp1_total_units = '' OR comp1_total_units = '""' OR lower(comp1_total_units) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp1_gross_sqft' AS "column", count(*) FILTER (WHERE (comp1_gross_sqft IS NULL OR comp1_gross_sqft = '' OR comp1_gross_sqft = '""' OR lower(comp1_gross_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp1_gross_income_per_sqft' AS "column", count(*) FILTER (WHERE (comp1_gross_income_per_sqft IS NULL OR comp1_gross_income_per_sqft = '' OR comp1_gross_income_per_sqft = '""' OR lower(comp1_gross_income_per_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp1_full_market_value' AS "column", count(*) FILTER (WHERE (comp1_full_market_value IS NULL OR comp1_full_market_value = '' OR comp1_full_market_value = '""' OR lower(comp1_full_market_value) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp1_dist_miles' AS "column", count(*) FILTER (WHERE (comp1_dist_miles IS NULL OR comp1_dist_miles = '' OR comp1_dist_miles = '""' OR lower(comp1_dist_miles) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp2_boro_block_lot' AS "column", count(*) FILTER (WHERE (comp2_boro_block_lot IS NULL OR comp2_boro_block_lot = '' OR comp2_boro_block_lot = '""' OR lower(comp2_boro_block_lot) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp2_address' AS "column", count(*) FILTER (WHERE (comp2_address IS NULL OR comp2_address = '' OR comp2_address = '""' OR lower(comp2_address) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp2_neighborhood' AS "column", count(*) FILTER (WHERE (comp2_neighborhood IS NULL OR comp2_neighborhood = '' OR comp2_neighborhood = '""' OR lower(comp2_neighborhood) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp2_building_class' AS "column", count(*) FILTER (WHERE (comp2_building_class IS NULL OR comp2_building_class = '' OR comp2_building_class = '""' OR lower(comp2_building_class) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp2_year_built' AS "column", count(*) FILTER (WHERE (comp2_year_built IS NULL OR comp2_year_built = '' OR comp2_year_built = '""' OR lower(comp2_year_built) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp2_total_units' AS "column", count(*) FILTER (WHERE (comp2_total_units IS NULL OR comp2_total_units = '' OR comp2_total_units = '""' OR lower(comp2_total_units) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp2_gross_sqft' AS "column", count(*) FILTER (WHERE (comp2_gross_sqft IS NULL OR comp2_gross_sqft = '' OR comp2_gross_sqft = '""' OR lower(comp2_gross_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp2_gross_income_per_sqft' AS "column", count(*) FILTER (WHERE (comp2_gross_income_per_sqft IS NULL OR comp2_gross_income_per_sqft = '' OR comp2_gross_income_per_sqft = '""' OR lower(comp2_gross_income_per_sqft) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp2_full_market_value' AS "column", count(*) FILTER (WHERE (comp2_full_market_value IS NULL OR comp2_full_market_value = '' OR comp2_full_market_value = '""' OR lower(comp2_full_market_value) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')) UNION ALL SELECT 'comp2_dist_miles' AS "column", count(*) FILTER (WHERE (comp2_dist_miles IS NULL OR comp2_dist_miles = '' OR comp2_dist_miles = '""' OR lower(comp2_dist_miles) = 'nan'))::DOUBLE / count(*) AS missing_ratio FROM (SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')))
SELECT c."column", CASE WHEN r.missing_ratio > 0.1 THEN 'drop_sparse' WHEN coalesce(p.n_non_numeric,0) = 0 THEN 'numeric' WHEN p.n_non_numeric > 10 THEN 'drop_high_cardinality' WHEN p.n_levels > 100 THEN 'drop_mixed' ELSE 'one_hot' END AS action,
r.missing_ratio, coalesce(p.n_levels,0) n_levels, coalesce(p.n_non_numeric,0) n_non_numeric FROM c JOIN r USING ("column") LEFT JOIN p USING ("column")
