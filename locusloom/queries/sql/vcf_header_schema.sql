WITH unquoted AS (
    SELECT file_name, regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g') AS line
    FROM vcf_lines WHERE regexp_matches(line_text, '^##(INFO|FORMAT)=<')
), declared AS (
    SELECT file_name, regexp_extract(line, '\w+') AS section, regexp_extract(line, '[<,]ID=([^,>]*)', 1) AS field_id,
           regexp_extract(line, '[<,]Number=([^,>]*)', 1) AS arity, regexp_extract(line, '[<,]Type=([^,>]*)', 1) AS kind
    FROM unquoted
    WHERE regexp_matches(line, '[<,]ID=') AND regexp_matches(line, '[<,]Number=') AND regexp_matches(line, '[<,]Type=')
)
SELECT section, field_id, count(DISTINCT file_name) AS n_files, count(DISTINCT (arity, kind)) AS n_definitions,
       CASE WHEN bool_and(kind = 'Flag') THEN 'boolean' WHEN bool_and(kind = 'Integer') THEN 'bigint'
            WHEN bool_and(kind IN ('Integer', 'Float')) THEN 'double' ELSE 'string' END AS value_type,
       value_type <> 'boolean' AND bool_or(arity <> '1') AS is_array
FROM declared GROUP BY section, field_id
