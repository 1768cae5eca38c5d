-- uses: snp_table
SELECT ID, count(DISTINCT (CH, POS)) AS n_places, count(DISTINCT CH) AS n_contigs,
       CASE WHEN n_contigs = 1 THEN max(POS) - min(POS) END AS spread
FROM snp_table GROUP BY ID HAVING n_places > 1
