-- uses: model_input_cells
SELECT site, column_name, count(*) - count(cell) AS n_null, count(value) AS n_numbers,
       count(cell) - count(value) AS n_unreadable, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM model_input_cells GROUP BY site, column_name
