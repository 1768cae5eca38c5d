-- uses: snp_quality_stats
WITH outcomes AS (
    SELECT *, n_1 + 2 * (n_2 - b) AS h, n_called - h - b AS a
    FROM (SELECT *, unnest(range(n_2 + n_1 // 2 + 1)) AS b FROM snp_quality_stats WHERE n_called > 0)
), logs AS (
    SELECT *, h * ln(2) - lgamma(a + 1) - lgamma(h + 1) - lgamma(b + 1) AS log_weight FROM outcomes WHERE a >= 0
), scaled AS (
    SELECT *, exp(log_weight - max(log_weight) OVER (PARTITION BY SNP)) AS weight,
           max(log_weight) FILTER (b = n_2) OVER (PARTITION BY SNP) AS observed
    FROM logs
)
SELECT SNP, n_0, n_1, n_2, sum(weight) FILTER (log_weight <= observed + ln(1.0000001)) / sum(weight) AS p_value
FROM scaled GROUP BY ALL
