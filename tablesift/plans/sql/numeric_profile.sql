WITH c AS (SELECT unnest(['boro_block_lot', 'condo_section', 'address', 'neighborhood', 'building_class', 'year_built', 'total_units', 'gross_sqft', 'est_gross_income', 'gross_income_per_sqft', 'full_market_value', 'market_value_per_sqft', 'comp1_boro_block_lot', 'comp1_address', 'comp1_neighborhood', 'comp1_building_class', 'comp1_year_built', 'comp1_total_units', 'comp1_gross_sqft', 'comp1_gross_income_per_sqft', 'comp1_full_market_value', 'comp1_dist_miles', 'comp2_boro_block_lot', 'comp2_address', 'comp2_neighborhood', 'comp2_building_class', 'comp2_year_built', 'comp2_total_units', 'comp2_gross_sqft', 'comp2_gross_income_per_sqft', 'comp2_full_market_value', 'comp2_dist_miles']) AS "column")
SELECT c."column", coalesce(p.n_levels, 0) n_levels, coalesce(p.n_non_numeric, 0) n_non_numeric FROM c LEFT JOIN (SELECT "column", count(*) AS n_levels, count(*) FILTER (WHERE NOT regexp_full_match(value, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) AS n_non_numeric FROM (SELECT DISTINCT 'boro_block_lot' AS "column", boro_block_lot::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (boro_block_lot::VARCHAR IS NULL OR boro_block_lot::VARCHAR = '' OR boro_block_lot::VARCHAR = '""' OR lower(boro_block_lot::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'condo_section' AS "column", condo_section::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (condo_section::VARCHAR IS NULL OR condo_section::VARCHAR = '' OR condo_section::VARCHAR = '""' OR lower(condo_section::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'address' AS "column", address::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (address::VARCHAR IS NULL OR address::VARCHAR = '' OR address::VARCHAR = '""' OR lower(address::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'neighborhood' AS "column", neighborhood::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (neighborhood::VARCHAR IS NULL OR neighborhood::VARCHAR = '' OR neighborhood::VARCHAR = '""' OR lower(neighborhood::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'building_class' AS "column", building_class::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (building_class::VARCHAR IS NULL OR building_class::VARCHAR = '' OR building_class::VARCHAR = '""' OR lower(building_class::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'year_built' AS "column", year_built::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (year_built::VARCHAR IS NULL OR year_built::VARCHAR = '' OR year_built::VARCHAR = '""' OR lower(year_built::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'total_units' AS "column", total_units::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (total_units::VARCHAR IS NULL OR total_units::VARCHAR = '' OR total_units::VARCHAR = '""' OR lower(total_units::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'gross_sqft' AS "column", gross_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (gross_sqft::VARCHAR IS NULL OR gross_sqft::VARCHAR = '' OR gross_sqft::VARCHAR = '""' OR lower(gross_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'est_gross_income' AS "column", est_gross_income::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (est_gross_income::VARCHAR IS NULL OR est_gross_income::VARCHAR = '' OR est_gross_income::VARCHAR = '""' OR lower(est_gross_income::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'gross_income_per_sqft' AS "column", gross_income_per_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (gross_income_per_sqft::VARCHAR IS NULL OR gross_income_per_sqft::VARCHAR = '' OR gross_income_per_sqft::VARCHAR = '""' OR lower(gross_income_per_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'full_market_value' AS "column", full_market_value::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (full_market_value::VARCHAR IS NULL OR full_market_value::VARCHAR = '' OR full_market_value::VARCHAR = '""' OR lower(full_market_value::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'market_value_per_sqft' AS "column", market_value_per_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (market_value_per_sqft::VARCHAR IS NULL OR market_value_per_sqft::VARCHAR = '' OR market_value_per_sqft::VARCHAR = '""' OR lower(market_value_per_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_boro_block_lot' AS "column", comp1_boro_block_lot::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp1_boro_block_lot::VARCHAR IS NULL OR comp1_boro_block_lot::VARCHAR = '' OR comp1_boro_block_lot::VARCHAR = '""' OR lower(comp1_boro_block_lot::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_address' AS "column", comp1_address::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp1_address::VARCHAR IS NULL OR comp1_address::VARCHAR = '' OR comp1_address::VARCHAR = '""' OR lower(comp1_address::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_neighborhood' AS "column", comp1_neighborhood::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp1_neighborhood::VARCHAR IS NULL OR comp1_neighborhood::VARCHAR = '' OR comp1_neighborhood::VARCHAR = '""' OR lower(comp1_neighborhood::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_building_class' AS "column", comp1_building_class::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp1_building_class::VARCHAR IS NULL OR comp1_building_class::VARCHAR = '' OR comp1_building_class::VARCHAR = '""' OR lower(comp1_building_class::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_year_built' AS "column", comp1_year_built::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp1_year_built::VARCHAR IS NULL OR comp1_year_built::VARCHAR = '' OR comp1_year_built::VARCHAR = '""' OR lower(comp1_year_built::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_total_units' AS "column", comp1_total_units::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp1_total_units::VARCHAR IS NULL OR comp1_total_units::VARCHAR = '' OR comp1_total_units::VARCHAR = '""' OR lower(comp1_total_units::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_gross_sqft' AS "column", comp1_gross_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp1_gross_sqft::VARCHAR IS NULL OR comp1_gross_sqft::VARCHAR = '' OR comp1_gross_sqft::VARCHAR = '""' OR lower(comp1_gross_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_gross_income_per_sqft' AS "column", comp1_gross_income_per_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp1_gross_income_per_sqft::VARCHAR IS NULL OR comp1_gross_income_per_sqft::VARCHAR = '' OR comp1_gross_income_per_sqft::VARCHAR = '""' OR lower(comp1_gross_income_per_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_full_market_value' AS "column", comp1_full_market_value::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp1_full_market_value::VARCHAR IS NULL OR comp1_full_market_value::VARCHAR = '' OR comp1_full_market_value::VARCHAR = '""' OR lower(comp1_full_market_value::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp1_dist_miles' AS "column", comp1_dist_miles::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp1_dist_miles::VARCHAR IS NULL OR comp1_dist_miles::VARCHAR = '' OR comp1_dist_miles::VARCHAR = '""' OR lower(comp1_dist_miles::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_boro_block_lot' AS "column", comp2_boro_block_lot::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp2_boro_block_lot::VARCHAR IS NULL OR comp2_boro_block_lot::VARCHAR = '' OR comp2_boro_block_lot::VARCHAR = '""' OR lower(comp2_boro_block_lot::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_address' AS "column", comp2_address::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp2_address::VARCHAR IS NULL OR comp2_address::VARCHAR = '' OR comp2_address::VARCHAR = '""' OR lower(comp2_address::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_neighborhood' AS "column", comp2_neighborhood::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp2_neighborhood::VARCHAR IS NULL OR comp2_neighborhood::VARCHAR = '' OR comp2_neighborhood::VARCHAR = '""' OR lower(comp2_neighborhood::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_building_class' AS "column", comp2_building_class::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp2_building_class::VARCHAR IS NULL OR comp2_building_class::VARCHAR = '' OR comp2_building_class::VARCHAR = '""' OR lower(comp2_building_class::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_year_built' AS "column", comp2_year_built::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp2_year_built::VARCHAR IS NULL OR comp2_year_built::VARCHAR = '' OR comp2_year_built::VARCHAR = '""' OR lower(comp2_year_built::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_total_units' AS "column", comp2_total_units::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp2_total_units::VARCHAR IS NULL OR comp2_total_units::VARCHAR = '' OR comp2_total_units::VARCHAR = '""' OR lower(comp2_total_units::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_gross_sqft' AS "column", comp2_gross_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp2_gross_sqft::VARCHAR IS NULL OR comp2_gross_sqft::VARCHAR = '' OR comp2_gross_sqft::VARCHAR = '""' OR lower(comp2_gross_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_gross_income_per_sqft' AS "column", comp2_gross_income_per_sqft::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp2_gross_income_per_sqft::VARCHAR IS NULL OR comp2_gross_income_per_sqft::VARCHAR = '' OR comp2_gross_income_per_sqft::VARCHAR = '""' OR lower(comp2_gross_income_per_sqft::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_full_market_value' AS "column", comp2_full_market_value::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp2_full_market_value::VARCHAR IS NULL OR comp2_full_market_value::VARCHAR = '' OR comp2_full_market_value::VARCHAR = '""' OR lower(comp2_full_market_value::VARCHAR) = 'nan') UNION ALL SELECT DISTINCT 'comp2_dist_miles' AS "column", comp2_dist_miles::VARCHAR AS value FROM (SELECT * FROM valuation_rows) WHERE NOT (comp2_dist_miles::VARCHAR IS NULL OR comp2_dist_miles::VARCHAR = '' OR comp2_dist_miles::VARCHAR = '""' OR lower(comp2_dist_miles::VARCHAR) = 'nan')) GROUP BY 1) p USING ("column")
