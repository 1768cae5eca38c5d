-- uses: classified_calls
SELECT sampleId, count(DISTINCT file_name) AS n_files, count(*) AS n_genotypes, count(*) FILTER (is_called) AS n_called,
       count(*) FILTER (heterozygous) AS n_heterozygous, count(*) FILTER (carrier AND carriers = 1) AS n_private,
       n_called / n_genotypes AS call_rate, avg(depth) AS mean_depth
FROM (SELECT *, sum(carrier::INTEGER) OVER (PARTITION BY file_name, line_no) AS carriers FROM classified_calls)
WHERE sampleId IS NOT NULL GROUP BY sampleId
