-- uses: numeric_cells
SELECT PTID, SNP, count(*) AS n_cells, CASE WHEN count(DISTINCT usable) = 1 THEN min(usable) END AS dosage,
       round(dosage)::INTEGER AS hard_call, count(DISTINCT usable) > 1 AS conflict
FROM (SELECT *, CASE WHEN value BETWEEN 0 AND 2 THEN value END AS usable FROM numeric_cells WHERE PTID IS NOT NULL)
GROUP BY PTID, SNP
