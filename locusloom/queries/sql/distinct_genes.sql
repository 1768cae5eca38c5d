-- uses: gene_table
SELECT DISTINCT ID AS GID, seqId AS CH, start, "end" FROM gene_table WHERE type = 'gene'
