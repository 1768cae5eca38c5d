-- uses: numeric_cells
WITH settled AS (
    SELECT SNP, file_name, min(value) AS dosage FROM numeric_cells WHERE PTID IS NOT NULL AND value BETWEEN 0 AND 2
    GROUP BY SNP, file_name, PTID HAVING min(value) = max(value)
), files AS (
    SELECT SNP, file_name, count(*) AS n, sum(dosage) AS total FROM settled GROUP BY ALL
), compared AS (
    SELECT a.*, sum(b.n) AS other_n, sum(b.total) AS other_total, (a.total + other_total) / (a.n + other_n) / 2 AS p
    FROM files AS a JOIN files AS b ON a.SNP = b.SNP AND a.file_name <> b.file_name GROUP BY 1, 2, 3, 4
)
SELECT SNP, file_name, n AS n_called, total / n / 2 AS frequency, other_total / other_n / 2 AS other_frequency,
       (frequency - other_frequency) / nullif(sqrt(p * (1 - p) * (0.5 / n + 0.5 / other_n)), 0) AS z_value
FROM compared
