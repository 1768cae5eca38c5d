-- uses: model_input_cells
WITH numbers AS (
    SELECT row_id, max(value) FILTER (column_name = 'mmse') AS MMSE, max(value) FILTER (column_name = 'mmse_bl') AS MMSE_bl,
           max(value) FILTER (column_name = 'pteducat') AS PTEDUCAT, max(value) FILTER (column_name = 'age') AS AGE,
           count(value) = 4 AS complete
    FROM model_input_cells GROUP BY row_id
)
SELECT n.*, ptid AS PTID, visit_code, site, diagnosis, entered_at, v.mmse <> '' AS has_outcome,
       CASE WHEN regexp_full_match(exam_date, '\d{4}-\d\d-\d\d') AND exam_date >= '0001'
            THEN try_cast(exam_date AS DATE) END AS exam_day
FROM pheno_visits AS v JOIN numbers AS n USING (row_id)
