-- uses: distinct_snps, distinct_genes
WITH snps AS (
    SELECT CH, floor(POS / 1000000)::BIGINT AS bin, count(*) AS n FROM distinct_snps GROUP BY ALL
), touched AS (
    SELECT CH, unnest(generate_series(floor((start - 10000) / 1000000)::BIGINT, floor(("end" + 10000) / 1000000)::BIGINT)) AS bin
    FROM (SELECT DISTINCT CH, start, "end" FROM distinct_genes WHERE CH IS NOT NULL)
)
SELECT CH, bin, coalesce(snps.n, 0) AS n_snps, coalesce(loci.n, 0) AS n_loci
FROM snps FULL JOIN (SELECT CH, bin, count(*) AS n FROM touched GROUP BY ALL) AS loci USING (CH, bin)
