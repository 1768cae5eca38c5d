-- uses: vcf_records, vcf_column_headers
WITH lines AS (
    SELECT *, string_split(line_text, chr(9)) AS f, min(line_no) OVER (PARTITION BY file_name, line_text) AS first_copy
    FROM vcf_lines WHERE NOT starts_with(line_text, '#')
), ordered AS (
    SELECT file_name, line_no, start < max(start) OVER (PARTITION BY file_name, contigName ORDER BY line_no) AS late
    FROM vcf_records
)
SELECT file_name, line_no,
       CASE WHEN line_text = '' THEN 'blank' WHEN len(f) < 8 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(f[2], '\d{1,18}') THEN 'bad_position'
            WHEN f[1] = '' OR f[4] = '' THEN 'missing_field' WHEN header IS NULL THEN 'no_header'
            WHEN len(f) <> len(header) THEN 'field_count' WHEN line_no > first_copy THEN 'repeated'
            WHEN late THEN 'out_of_order' END AS problem
FROM lines LEFT JOIN vcf_column_headers USING (file_name) LEFT JOIN ordered USING (file_name, line_no)
WHERE problem IS NOT NULL
