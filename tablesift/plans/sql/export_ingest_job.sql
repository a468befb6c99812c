SELECT file_name, line_no, tf[1]::BIGINT AS well_id, CASE WHEN (tf[2] IS NULL OR tf[2] = '' OR tf[2] = '""' OR lower(tf[2]) = 'nan') THEN NULL ELSE tf[2]::DOUBLE END AS depth_ft, CASE WHEN (tf[3] IS NULL OR tf[3] = '' OR tf[3] = '""' OR lower(tf[3]) = 'nan') THEN NULL ELSE tf[3]::DOUBLE END AS water_level_ft, CASE WHEN (tf[4] IS NULL OR tf[4] = '' OR tf[4] = '""' OR lower(tf[4]) = 'nan') THEN NULL ELSE tf[4]::DOUBLE END AS temperature_c, CASE WHEN (tf[5] IS NULL OR tf[5] = '' OR tf[5] = '""' OR lower(tf[5]) = 'nan') THEN NULL ELSE tf[5]::DOUBLE END AS conductivity_us_cm, CASE WHEN (tf[6] IS NULL OR tf[6] = '' OR tf[6] = '""' OR lower(tf[6]) = 'nan') THEN NULL ELSE tf[6]::DOUBLE END AS ph
FROM (SELECT *, list_transform(fields, lambda f: trim(f)) AS tf FROM (SELECT file_name, line_no, line, clean, clean = '' AS is_blank,
 list_transform(string_split(clean, chr(9)), lambda f: CASE WHEN (CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(f[2:length(f)-1], '""', '"') ELSE f END) = '' THEN NULL ELSE (CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(f[2:length(f)-1], '""', '"') ELSE f END) END) AS fields
FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN line[1:length(line)-1] ELSE line END AS clean FROM export_lines)) WHERE NOT is_blank AND NOT (fields = ['well_id', 'depth_ft', 'water_level_ft', 'temperature_c', 'conductivity_us_cm', 'ph'])) WHERE (len(tf) = 6 OR (len(tf) = 7 AND (tf[7] IS NULL OR tf[7] = ''))) AND coalesce(regexp_full_match(tf[1], '^\s*[+-]?\d+\s*$'), false) AND ((tf[2] IS NULL OR tf[2] = '' OR tf[2] = '""' OR lower(tf[2]) = 'nan') OR coalesce(regexp_full_match(tf[2], '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'), false)) AND ((tf[3] IS NULL OR tf[3] = '' OR tf[3] = '""' OR lower(tf[3]) = 'nan') OR coalesce(regexp_full_match(tf[3], '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'), false)) AND ((tf[4] IS NULL OR tf[4] = '' OR tf[4] = '""' OR lower(tf[4]) = 'nan') OR coalesce(regexp_full_match(tf[4], '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'), false)) AND ((tf[5] IS NULL OR tf[5] = '' OR tf[5] = '""' OR lower(tf[5]) = 'nan') OR coalesce(regexp_full_match(tf[5], '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'), false)) AND ((tf[6] IS NULL OR tf[6] = '' OR tf[6] = '""' OR lower(tf[6]) = 'nan') OR coalesce(regexp_full_match(tf[6], '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'), false))
