-- uses: subject_dosages, kinship_pairs
WITH RECURSIVE subjects AS (
    SELECT PTID AS member, count(dosage) AS n_called FROM subject_dosages GROUP BY PTID
), links AS (
    SELECT ptid_a AS a, ptid_b AS b FROM kinship_pairs UNION ALL SELECT ptid_b, ptid_a FROM kinship_pairs
), reach AS (
    SELECT member AS PTID, member FROM subjects UNION SELECT PTID, b FROM reach JOIN links ON member = a
)
SELECT PTID, min(member) AS family_id, count(*) AS family_size, first(member ORDER BY n_called DESC, member) = PTID AS chosen
FROM reach JOIN subjects USING (member) GROUP BY PTID
