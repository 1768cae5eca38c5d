-- uses: vcf_fields
WITH written AS (
    SELECT file_name, line_no, info_keys,
           [nullif(nullif(info[list_position(info_keys, k)][length(k) + 2:], ''), '.')
            FOR k IN ['DP', 'AF', 'END', 'MQ', 'SVTYPE', 'CIEND', 'TAGS']] AS v
    FROM vcf_fields
)
SELECT file_name, line_no,
       try_cast(regexp_extract(v[1], '^-?\d{1,18}$') AS BIGINT) AS INFO_DP,
       [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END
        FOR x IN string_split(v[2], ',')] AS INFO_AF,
       nullif(list_contains(info_keys, 'DB'), false) AS INFO_DB,
       try_cast(regexp_extract(v[3], '^-?\d{1,18}$') AS BIGINT) AS INFO_END,
       CASE WHEN regexp_full_match(v[4], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(v[4] AS DOUBLE)) THEN try_cast(v[4] AS DOUBLE) END AS INFO_MQ,
       v[5] AS INFO_SVTYPE,
       [try_cast(regexp_extract(x, '^-?\d{1,18}$') AS BIGINT) FOR x IN string_split(v[6], ',')] AS INFO_CIEND,
       [nullif(nullif(x, ''), '.') FOR x IN string_split(v[7], ',')] AS INFO_TAGS
FROM written
