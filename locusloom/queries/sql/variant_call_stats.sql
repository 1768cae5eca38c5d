-- uses: classified_calls
SELECT file_name, line_no, count(*) AS n_samples, count(*) FILTER (is_called) AS n_called,
       count(*) FILTER (heterozygous) AS n_heterozygous, sum(if(is_called, len(calls), 0))::BIGINT AS n_alleles,
       sum(if(is_called, len([x FOR x IN calls IF x > 0]), 0))::BIGINT AS n_alternate, n_called / n_samples AS call_rate,
       n_alternate / nullif(n_alleles, 0) AS alternate_frequency, avg(depth) AS mean_depth
FROM classified_calls GROUP BY file_name, line_no
