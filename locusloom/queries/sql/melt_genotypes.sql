-- uses: subject_lines
SELECT file_name, line_no, column_no::INTEGER AS column_no, PTID, SNP, nullif(cell, '') AS number
FROM (
    SELECT file_name, line_no, PTID, generate_subscripts(header, 1) AS column_no, unnest(header) AS SNP, unnest(cells) AS cell
    FROM subject_lines
)
WHERE contains(SNP, 'rs')
