-- uses: distinct_snps, distinct_genes
SELECT ID, CH, POS, Finish, GID, start, "end", least(Finish, "end") - greatest(POS, start) AS overlap_bases,
       overlap_bases / ("end" - start) AS gene_share
FROM distinct_snps JOIN distinct_genes USING (CH) WHERE Finish - POS >= 50 AND overlap_bases > 0
