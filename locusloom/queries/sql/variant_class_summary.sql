WITH alleles AS (
    SELECT DISTINCT chrom, pos, upper(ref_allele) AS r, unnest(string_split(upper(alt_alleles), ',')) AS a
    FROM snp_bank WHERE alt_alleles NOT IN ('', '.')
), kinds AS (
    SELECT chrom, CASE WHEN NOT regexp_full_match(r, '[ACGT]+') OR NOT regexp_full_match(a, '[ACGT]+') OR r = a THEN 'other'
                       WHEN list_sort([r, a]) IN (['A', 'G'], ['C', 'T']) THEN 'transition'
                       WHEN length(r) = 1 AND length(a) = 1 THEN 'transversion' WHEN length(a) > length(r) THEN 'insertion'
                       WHEN length(a) < length(r) THEN 'deletion' ELSE 'substitution' END AS kind
    FROM alleles
)
SELECT chrom, count(*) FILTER (kind = 'transition') AS n_transition, count(*) FILTER (kind = 'transversion') AS n_transversion,
       count(*) FILTER (kind = 'insertion') AS n_insertion, count(*) FILTER (kind = 'deletion') AS n_deletion,
       count(*) FILTER (kind = 'substitution') AS n_substitution, count(*) FILTER (kind = 'other') AS n_other,
       n_transition / nullif(n_transversion, 0) AS ts_tv_ratio
FROM kinds GROUP BY chrom
