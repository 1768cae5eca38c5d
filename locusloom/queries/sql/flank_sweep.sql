-- uses: distinct_snps, distinct_genes
SELECT flank, s.CH, count(start) AS n_pairs, count(DISTINCT (ID, POS, Finish)) FILTER (start IS NOT NULL) AS n_mapped_snps,
       count(*) FILTER (start IS NULL) AS n_unmapped_snps,
       count(DISTINCT (GID, start, "end")) FILTER (start IS NOT NULL) AS n_genes_hit
FROM (SELECT *, unnest([0, 1000, 10000, 100000, 500000]::BIGINT[]) AS flank FROM distinct_snps) AS s
LEFT JOIN distinct_genes AS g ON s.CH = g.CH AND POS + flank >= start AND Finish - flank <= "end"
GROUP BY flank, s.CH
