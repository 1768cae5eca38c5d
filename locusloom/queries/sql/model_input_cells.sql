-- One row per visit and model input, with the cell's numeric value if it has one.
SELECT *, CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS value
FROM (
    SELECT row_id, site, unnest(['mmse', 'mmse_bl', 'pteducat', 'age']) AS column_name,
           unnest([mmse, mmse_bl, pteducat, age]) AS cell
    FROM pheno_visits
)
