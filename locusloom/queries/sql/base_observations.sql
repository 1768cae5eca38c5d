-- uses: typed_visits, subject_lines
SELECT row_number() OVER (ORDER BY file_name, line_no, row_id) AS ID, row_id, file_name, line_no, PTID,
       MMSE, MMSE_bl, PTEDUCAT, AGE
FROM typed_visits JOIN subject_lines USING (PTID) WHERE has_outcome
