WITH typed AS (
    SELECT trait, snp, study,
           CASE WHEN regexp_full_match(beta, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(beta AS DOUBLE)) THEN try_cast(beta AS DOUBLE) END AS effect,
           CASE WHEN regexp_full_match(se, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(se AS DOUBLE)) THEN try_cast(se AS DOUBLE) END AS error
    FROM hit_list
), studies AS (
    SELECT *, 1 / error ** 2 AS weight FROM typed WHERE COLUMNS(*) IS NOT NULL AND error > 0
    QUALIFY row_number() OVER (PARTITION BY trait, snp, study ORDER BY error, effect) = 1
), pooled AS (
    SELECT *, sum(weight * effect) OVER finding / sum(weight) OVER finding AS pooled_beta
    FROM studies WINDOW finding AS (PARTITION BY trait, snp)
)
SELECT trait, snp, count(*) AS n_studies, pooled_beta, 1 / sqrt(sum(weight)) AS pooled_se, pooled_beta / pooled_se AS z_value,
       sum(weight * (effect - pooled_beta) ** 2) AS heterogeneity_q
FROM pooled GROUP BY trait, snp, pooled_beta
