-- uses: subject_dosages
SELECT SNP, count(*) AS n_subjects, count(dosage) AS n_called, n_called / n_subjects AS call_rate,
       count(*) FILTER (hard_call = 0) AS n_0, count(*) FILTER (hard_call = 1) AS n_1, count(*) FILTER (hard_call = 2) AS n_2,
       avg(hard_call) / 2 AS frequency, least(frequency, 1 - frequency) AS minor_frequency
FROM subject_dosages GROUP BY SNP
