-- uses: vcf_to_dosages, subject_dosages
SELECT file_name, PTID, count(*) AS n_compared, count(*) FILTER (number = hard_call) AS n_equal,
       n_equal / n_compared AS concordance, n_compared >= 20 AND 10 * n_equal < 8 * n_compared AS suspect
FROM vcf_to_dosages JOIN subject_dosages USING (PTID, SNP)
WHERE number IS NOT NULL AND hard_call IS NOT NULL GROUP BY file_name, PTID
