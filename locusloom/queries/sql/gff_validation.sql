-- uses: gff_features
WITH links AS (SELECT *, unnest(Parent) AS one_parent FROM gff_features)
SELECT file_name, line_no, 'malformed' AS problem
FROM gff_lines AS l ANTI JOIN gff_features USING (file_name, line_no)
WHERE line_text <> '' AND NOT starts_with(line_text, '#') AND NOT EXISTS (
    FROM gff_lines AS m WHERE m.file_name = l.file_name AND m.line_no < l.line_no AND m.line_text = '##FASTA')
UNION SELECT file_name, line_no, 'reversed' FROM gff_features WHERE start + 1 > "end"
UNION SELECT file_name, line_no, 'repeated' FROM gff_features
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name, line_text)
UNION SELECT file_name, line_no, if(EXISTS (FROM gff_features AS p WHERE p.ID = one_parent), 'outside_parent', 'orphan')
    FROM links AS c WHERE NOT EXISTS (
        FROM gff_features AS p WHERE p.ID = one_parent AND p.seqId = c.seqId AND p.start <= c.start AND p."end" >= c."end")
