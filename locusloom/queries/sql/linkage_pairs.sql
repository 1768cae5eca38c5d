-- uses: subject_dosages, placed_snps
WITH calls AS (
    SELECT *, hard_call AS g FROM subject_dosages JOIN placed_snps USING (SNP) WHERE hard_call IS NOT NULL
), pairs AS (
    SELECT a.SNP AS snp_a, b.SNP AS snp_b, CH, abs(a.POS - b.POS) AS distance, count(*) AS n,
           n * sum(a.g * b.g) - sum(a.g) * sum(b.g) AS shared,
           (n * sum(a.g * a.g) - sum(a.g) * sum(a.g)) * (n * sum(b.g * b.g) - sum(b.g) * sum(b.g)) AS spread
    FROM calls AS a JOIN calls AS b USING (PTID, CH)
    WHERE a.SNP < b.SNP AND abs(a.POS - b.POS) <= 250000 GROUP BY 1, 2, 3, 4
)
SELECT snp_a, snp_b, CH, distance, n AS n_subjects, shared * shared / spread AS r2
FROM pairs WHERE n >= 20 AND 5 * shared * shared > spread
