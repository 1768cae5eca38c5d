-- uses: distinct_snps, distinct_genes
SELECT ID, CH, POS, Finish, best.GID, best.diameter
FROM (
    SELECT ID, CH, POS, Finish,
           min({diameter: greatest(0, start - POS, Finish - "end"), GID: GID}) FILTER (GID IS NOT NULL) AS best
    FROM distinct_snps LEFT JOIN distinct_genes USING (CH) GROUP BY ID, CH, POS, Finish
)
