-- uses: subject_lines, subject_dosages
WITH calls AS (
    SELECT * FROM subject_dosages JOIN (SELECT DISTINCT file_name, PTID FROM subject_lines) USING (PTID)
    WHERE hard_call IS NOT NULL
)
SELECT DISTINCT a.PTID AS ptid_a, b.PTID AS ptid_b, count(*) AS n_snps,
       count(*) FILTER (a.hard_call = 1 AND b.hard_call = 1) AS n_both_het,
       count(*) FILTER (abs(a.hard_call - b.hard_call) = 2) AS n_opposite,
       (n_both_het - 2 * n_opposite) / nullif(sum(a.hard_call % 2 + b.hard_call % 2), 0) AS kinship
FROM calls AS a JOIN calls AS b USING (file_name, SNP) WHERE a.PTID < b.PTID
GROUP BY file_name, a.PTID, b.PTID HAVING n_snps >= 100 AND kinship > 0.177
