SELECT file_name, count(*) n_lines, count(*) FILTER (WHERE fields = ['well_id', 'depth_ft', 'water_level_ft', 'temperature_c', 'conductivity_us_cm', 'ph']) n_headers, count(*) FILTER (WHERE is_blank) n_blank, count(*) FILTER (WHERE NOT is_blank AND NOT (fields = ['well_id', 'depth_ft', 'water_level_ft', 'temperature_c', 'conductivity_us_cm', 'ph']) AND ((fields[1] IS NULL OR fields[1] = '' OR fields[1] = '""' OR lower(fields[1]) = 'nan')::BIGINT + (fields[2] IS NULL OR fields[2] = '' OR fields[2] = '""' OR lower(fields[2]) = 'nan')::BIGINT + (fields[3] IS NULL OR fields[3] = '' OR fields[3] = '""' OR lower(fields[3]) = 'nan')::BIGINT + (fields[4] IS NULL OR fields[4] = '' OR fields[4] = '""' OR lower(fields[4]) = 'nan')::BIGINT + (fields[5] IS NULL OR fields[5] = '' OR fields[5] = '""' OR lower(fields[5]) = 'nan')::BIGINT + (fields[6] IS NULL OR fields[6] = '' OR fields[6] = '""' OR lower(fields[6]) = 'nan')::BIGINT) > 0) n_incomplete FROM (SELECT file_name, line_no, line, clean, clean = '' AS is_blank,
 list_transform(string_split(clean, chr(9)), lambda f: CASE WHEN (CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(f[2:length(f)-1], '""', '"') ELSE f END) = '' THEN NULL ELSE (CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(f[2:length(f)-1], '""', '"') ELSE f END) END) AS fields
FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN line[1:length(line)-1] ELSE line END AS clean FROM export_lines)) GROUP BY file_name
