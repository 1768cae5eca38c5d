-- uses: vcf_records, vcf_genotype_calls
WITH chosen AS (
    SELECT file_name, names[1] AS SNP, min(line_no) AS line_no
    FROM vcf_records WHERE len(alternateAlleles) = 1 AND len(names) > 0 GROUP BY ALL
)
SELECT file_name, SNP, sample_no, sampleId AS PTID,
       CASE WHEN list_has_all([0, 1], calls) THEN list_sum(calls)::INTEGER END AS number
FROM chosen JOIN vcf_genotype_calls USING (file_name, line_no) WHERE sampleId IS NOT NULL
