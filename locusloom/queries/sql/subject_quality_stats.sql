-- uses: subject_dosages, snp_quality_stats
SELECT PTID, count(*) AS n_snps, count(dosage) AS n_called, count(*) FILTER (conflict) AS n_conflicts,
       count(*) FILTER (hard_call = 1) AS n_heterozygous, count(dosage) / count(*) AS call_rate,
       coalesce(sum(2 * frequency * (1 - frequency)) FILTER (dosage IS NOT NULL), 0) AS expected_heterozygous,
       n_heterozygous / nullif(expected_heterozygous, 0) AS heterozygosity_ratio
FROM subject_dosages JOIN snp_quality_stats USING (SNP) GROUP BY PTID
