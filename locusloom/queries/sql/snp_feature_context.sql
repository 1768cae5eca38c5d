-- uses: distinct_snps, gene_table
WITH nearby AS (
    SELECT s.*, g.ID AS feature, type, start <= POS AND Finish <= "end" AS inside
    FROM distinct_snps AS s LEFT JOIN gene_table AS g ON CH = seqId AND POS >= start - 10000 AND Finish <= "end" + 10000
)
SELECT ID, CH, POS, Finish,
       CASE WHEN bool_or(inside AND type = 'UTR') THEN 'UTR' WHEN bool_or(inside AND type = 'exon') THEN 'exon'
            WHEN bool_or(inside AND type = 'gene') THEN 'gene' WHEN bool_or(inside AND type = 'region') THEN 'region'
            WHEN bool_or(type = 'gene') THEN 'near_gene' ELSE 'intergenic' END AS context,
       count(DISTINCT feature) FILTER (inside AND type = 'transcript') AS n_transcripts
FROM nearby GROUP BY ID, CH, POS, Finish
