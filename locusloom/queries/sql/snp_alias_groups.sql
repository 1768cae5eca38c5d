WITH RECURSIVE links AS (
    SELECT DISTINCT a, b
    FROM snp_bank, unnest(string_split(snp_ids, ';')) AS x(a), unnest(string_split(snp_ids, ';')) AS y(b)
    WHERE a <> b AND a NOT IN ('', '.') AND b NOT IN ('', '.')
), reach AS (
    SELECT a AS ID, b AS other FROM links UNION SELECT ID, b FROM reach JOIN links ON other = a
)
SELECT ID, first(other ORDER BY length(other), other) AS canonical_id, count(*) AS group_size FROM reach GROUP BY ID
