SELECT * FROM valuation_rows WHERE NOT (boro_block_lot IS NOT DISTINCT FROM 'boro_block_lot' AND condo_section IS NOT DISTINCT FROM 'condo_section' AND address IS NOT DISTINCT FROM 'address' AND neighborhood IS NOT DISTINCT FROM 'neighborhood' AND building_class IS NOT DISTINCT FROM 'building_class' AND year_built IS NOT DISTINCT FROM 'year_built' AND total_units IS NOT DISTINCT FROM 'total_units' AND gross_sqft IS NOT DISTINCT FROM 'gross_sqft' AND est_gross_income IS NOT DISTINCT FROM 'est_gross_income' AND gross_income_per_sqft IS NOT DISTINCT FROM 'gross_income_per_sqft' AND full_market_value IS NOT DISTINCT FROM 'full_market_value' AND market_value_per_sqft IS NOT DISTINCT FROM 'market_value_per_sqft' AND comp1_boro_block_lot IS NOT DISTINCT FROM 'comp1_boro_block_lot' AND comp1_address IS NOT DISTINCT FROM 'comp1_address' AND comp1_neighborhood IS NOT DISTINCT FROM 'comp1_neighborhood' AND comp1_building_class IS NOT DISTINCT FROM 'comp1_building_class' AND comp1_year_built IS NOT DISTINCT FROM 'comp1_year_built' AND comp1_total_units IS NOT DISTINCT FROM 'comp1_total_units' AND comp1_gross_sqft IS NOT DISTINCT FROM 'comp1_gross_sqft' AND comp1_gross_income_per_sqft IS NOT DISTINCT FROM 'comp1_gross_income_per_sqft' AND comp1_full_market_value IS NOT DISTINCT FROM 'comp1_full_market_value' AND comp1_dist_miles IS NOT DISTINCT FROM 'comp1_dist_miles' AND comp2_boro_block_lot IS NOT DISTINCT FROM 'comp2_boro_block_lot' AND comp2_address IS NOT DISTINCT FROM 'comp2_address' AND comp2_neighborhood IS NOT DISTINCT FROM 'comp2_neighborhood' AND comp2_building_class IS NOT DISTINCT FROM 'comp2_building_class' AND comp2_year_built IS NOT DISTINCT FROM 'comp2_year_built' AND comp2_total_units IS NOT DISTINCT FROM 'comp2_total_units' AND comp2_gross_sqft IS NOT DISTINCT FROM 'comp2_gross_sqft' AND comp2_gross_income_per_sqft IS NOT DISTINCT FROM 'comp2_gross_income_per_sqft' AND comp2_full_market_value IS NOT DISTINCT FROM 'comp2_full_market_value' AND comp2_dist_miles IS NOT DISTINCT FROM 'comp2_dist_miles')
