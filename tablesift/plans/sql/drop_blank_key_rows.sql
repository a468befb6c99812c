SELECT file_name, line_no, line FROM (SELECT file_name, line_no, line, clean, clean = '' AS is_blank,
 list_transform(string_split(clean, chr(9)), lambda f: CASE WHEN (CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(f[2:length(f)-1], '""', '"') ELSE f END) = '' THEN NULL ELSE (CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(f[2:length(f)-1], '""', '"') ELSE f END) END) AS fields
FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN line[1:length(line)-1] ELSE line END AS clean FROM export_lines)) WHERE NOT (fields[1] IS NULL OR fields[1] = '' OR fields[1] = '""' OR lower(fields[1]) = 'nan')
