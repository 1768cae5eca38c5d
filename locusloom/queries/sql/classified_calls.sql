-- uses: vcf_genotype_calls
SELECT *, NOT list_contains(calls, -1) AS is_called, is_called AND list_unique(calls) > 1 AS heterozygous,
       is_called AND list_max(calls) > 0 AS carrier
FROM vcf_genotype_calls
