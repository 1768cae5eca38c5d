-- uses: vcf_fields, vcf_column_headers
WITH samples AS (
    SELECT file_name, line_no, string_split(f[9], ':') AS format,
           unnest(f[10:]) AS field, generate_subscripts(f[10:], 1) AS sample_no
    FROM vcf_fields
), written AS (
    SELECT *, [string_split(field, ':')[list_position(format, k)] FOR k IN ['GT', 'DP', 'GQ', 'AD']] AS v FROM samples
)
SELECT file_name, line_no, sample_no::INTEGER AS sample_no, header[9 + sample_no] AS sampleId,
       coalesce([coalesce(try_cast(regexp_extract(x, '^\d{1,9}$') AS INTEGER), -1)
                 FOR x IN string_split(replace(v[1], '|', '/'), '/')], [-1]) AS calls,
       coalesce(contains(v[1], '|'), false) AS phased,
       try_cast(regexp_extract(v[2], '^\d{1,9}$') AS INTEGER) AS depth,
       try_cast(regexp_extract(v[3], '^\d{1,9}$') AS INTEGER) AS conditionalQuality,
       CASE WHEN regexp_full_match(v[4], '\d{1,9}(,\d{1,9})*')
            THEN try_cast(string_split(v[4], ',') AS INTEGER[]) END AS alleleDepths
FROM written LEFT JOIN vcf_column_headers USING (file_name)
