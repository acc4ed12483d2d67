SELECT dump_file, line_no, line FROM raw_ad_lines
WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line) END, '') <> 'OBJECT'
