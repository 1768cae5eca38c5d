-- uses: distinct_snps, gene_table
SELECT CH, s.ID, POS, Finish, start, "end", g.ID AS GID, Name, source, type, strand, Parent,
       greatest(0, start - POS, Finish - "end") AS diameter
FROM distinct_snps AS s JOIN gene_table AS g ON CH = seqId AND POS >= start - 10000 AND Finish <= "end" + 10000
WHERE type = 'gene'
