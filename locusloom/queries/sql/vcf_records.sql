-- uses: vcf_fields
SELECT file_name, line_no, f[1] AS contigName, pos - 1 AS start,
       CASE WHEN written_end >= pos THEN written_end ELSE pos - 1 + length(f[4]) END AS "end",
       CASE WHEN f[3] NOT IN ('', '.') THEN string_split(f[3], ';') ELSE [] END AS names,
       f[4] AS referenceAllele,
       CASE WHEN f[5] NOT IN ('', '.') THEN string_split(f[5], ',') ELSE [] END AS alternateAlleles,
       CASE WHEN regexp_full_match(f[6], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(f[6] AS DOUBLE)) THEN try_cast(f[6] AS DOUBLE) END AS qual,
       CASE WHEN f[7] NOT IN ('', '.') THEN string_split(f[7], ';') ELSE [] END AS filters
FROM (
    SELECT *, f[2]::BIGINT AS pos,
           try_cast(regexp_extract(info[list_position(info_keys, 'END')][5:], '^-?\d{1,18}$') AS BIGINT) AS written_end
    FROM vcf_fields
)
