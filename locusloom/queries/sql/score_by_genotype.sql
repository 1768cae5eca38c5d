-- uses: model_frame
SELECT SNP, dosage, visit_code, count(*) AS n_visits, count(DISTINCT f.PTID) AS n_subjects, avg(f.MMSE) AS mean_score,
       stddev_samp(f.MMSE) AS sd_score
FROM (UNPIVOT model_frame ON COLUMNS('^rs') INTO NAME SNP VALUE dosage) AS f JOIN pheno_visits USING (row_id)
WHERE f.MMSE IS NOT NULL GROUP BY SNP, dosage, visit_code
