-- uses: vcf_records, gene_table
WITH counts AS (
    SELECT contig, count(*) FILTER (kind = 'bank') AS n_bank_rows, count(*) FILTER (kind = 'call') AS n_call_records,
           count(*) FILTER (kind = 'gene') AS n_genes
    FROM (SELECT chrom AS contig, 'bank' AS kind FROM snp_bank
          UNION ALL SELECT contigName, 'call' FROM vcf_records
          UNION ALL SELECT seqId, type FROM gene_table WHERE type = 'gene')
    WHERE contig IS NOT NULL GROUP BY contig
)
SELECT c.*, CASE WHEN c.n_genes = 0 AND other.n_genes > 0 THEN other.contig END AS suggested
FROM counts AS c LEFT JOIN counts AS other ON other.contig = if(starts_with(c.contig, 'chr'), c.contig[4:], 'chr' || c.contig)
