-- uses: genotype_headers
SELECT file_name, line_no, header, string_split(line_text, ',') AS cells,
       nullif(cells[list_position(header, 'PTID')], '') AS PTID
FROM geno_lines JOIN genotype_headers USING (file_name) WHERE line_no > 1 AND line_text <> ''
