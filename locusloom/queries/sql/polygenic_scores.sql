-- uses: subject_dosages, hit_meta_analysis
SELECT PTID, trait, count(*) AS n_snps, count(*) - count(dosage) AS n_filled, sum(pooled_beta * coalesce(dosage, mean)) AS score
FROM (SELECT *, avg(dosage) OVER (PARTITION BY SNP) AS mean FROM subject_dosages) JOIN hit_meta_analysis USING (SNP)
WHERE mean IS NOT NULL GROUP BY PTID, trait
