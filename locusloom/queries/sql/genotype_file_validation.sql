-- uses: genotype_headers, subject_lines, numeric_cells
SELECT file_name, len(header) AS n_columns, len([x FOR x IN header IF contains(x, 'rs')]) AS n_snp_columns,
       (SELECT count(*) FROM subject_lines WHERE file_name = h.file_name) AS n_lines,
       (SELECT count(*) FROM subject_lines WHERE file_name = h.file_name AND len(cells) <> len(header)) AS n_ragged,
       (SELECT count(*) FROM subject_lines WHERE file_name = h.file_name AND PTID IS NULL) AS n_without_subject,
       (SELECT count(PTID) FROM (SELECT file_name, PTID FROM subject_lines GROUP BY ALL HAVING count(*) > 1)
        WHERE file_name = h.file_name) AS n_repeated_subjects,
       (SELECT count(*) FROM numeric_cells WHERE file_name = h.file_name AND number IS NULL) AS n_null_cells,
       (SELECT count(number) FROM numeric_cells WHERE file_name = h.file_name AND value IS NULL) AS n_text_cells
FROM genotype_headers AS h
