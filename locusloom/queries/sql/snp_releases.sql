-- One row per bank record and ID, with its interval and release.
SELECT unnest(string_split(snp_ids, ';')) AS ID, chrom AS CH, b.pos - 1 AS POS,
       CASE WHEN written_end >= b.pos THEN written_end ELSE b.pos - 1 + length(ref_allele) END AS TAIL, released_at
FROM (
    SELECT *, [entry FOR entry IN string_split(info, ';') IF split_part(entry, '=', 1) = 'END'][1] AS end_entry,
           try_cast(regexp_extract(end_entry[5:], '^-?\d{1,18}$') AS BIGINT) AS written_end
    FROM snp_bank WHERE snp_ids NOT IN ('', '.')
) AS b
