-- The GFF3 lines that are features, with their decoded attributes.
WITH fields AS (
    SELECT *, [nullif(nullif(x, ''), '.') FOR x IN string_split(line_text, chr(9))] AS f
    FROM gff_lines WHERE NOT starts_with(line_text, '#')
), written AS (
    SELECT *, [[entry FOR entry IN string_split(f[9], ';') IF starts_with(entry, k || '=')][1][length(k) + 2:]
               FOR k IN ['ID', 'Name', 'Parent', 'Alias', 'biotype', 'description', 'logic_name', 'rank', 'tag', 'version']] AS v
    FROM fields WHERE len(f) = 9 AND regexp_full_match(f[4], '\d{1,18}') AND regexp_full_match(f[5], '\d{1,18}')
)
SELECT file_name, line_no, line_text, f[1] AS seqId, f[2] AS source, f[3] AS type,
       f[4]::BIGINT - 1 AS start, f[5]::BIGINT AS "end",
       CASE WHEN regexp_full_match(f[6], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(f[6] AS DOUBLE)) THEN try_cast(f[6] AS DOUBLE) END AS score,
       f[7] AS strand, try_cast(regexp_extract(f[8], '^-?\d{1,18}$') AS INTEGER) AS phase,
       url_decode(v[1]) AS ID, url_decode(v[2]) AS Name,
       [url_decode(x) FOR x IN string_split(v[3], ',')] AS Parent, [url_decode(x) FOR x IN string_split(v[4], ',')] AS Alias,
       url_decode(v[5]) AS biotype, url_decode(v[6]) AS description, url_decode(v[7]) AS logic_name,
       url_decode(v[8]) AS rank, url_decode(v[9]) AS tag, url_decode(v[10]) AS version
FROM written
