-- uses: distinct_snps, gene_table
WITH sides AS (
    SELECT g.*, CASE WHEN POS IS NULL THEN NULL WHEN POS >= start AND Finish <= "end" THEN 'inside'
                     WHEN (POS < start) = (strand IS DISTINCT FROM '-') THEN 'up' ELSE 'down' END AS side
    FROM (SELECT DISTINCT ID AS GID, seqId AS CH, start, "end", strand FROM gene_table WHERE type = 'gene') AS g
    LEFT JOIN distinct_snps AS s ON s.CH = g.CH AND POS >= start - 10000 AND Finish <= "end" + 10000
)
SELECT GID, CH, start, "end", strand, count(*) FILTER (side = 'inside') AS n_inside,
       count(*) FILTER (side = 'up') AS n_upstream, count(*) FILTER (side = 'down') AS n_downstream
FROM sides GROUP BY ALL
