-- uses: typed_visits, subject_lines
SELECT PTID, coalesce(visits, 0) AS n_visits, coalesce(usable, 0) AS n_complete, coalesce(lines, 0) AS n_genotype_lines,
       CASE WHEN visits IS NULL THEN 'no_visits' WHEN lines IS NULL THEN 'no_genotypes'
            WHEN usable = 0 THEN 'no_complete_visit' WHEN lines > 1 THEN 'repeated' ELSE 'included' END AS status
FROM (SELECT PTID, count(*) AS visits, count(*) FILTER (complete) AS usable FROM typed_visits GROUP BY PTID)
FULL JOIN (SELECT PTID, count(*) AS lines FROM subject_lines GROUP BY PTID) USING (PTID)
WHERE PTID IS NOT NULL
